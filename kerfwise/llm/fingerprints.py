"""Document fingerprints for finding the paragraphs that differ between two versions of a text.

A fingerprint is an invertible Bloom lookup table, or IBLT (Goodrich and Mitzenmacher, 2011; Eppstein et al., SIGCOMM
2011). Each paragraph digest is inserted into three cells, each storing a count, the XOR of its digests and the XOR of
their checksums. Subtracting two tables cancels the shared paragraphs. The difference is decoded by peeling: a pure
cell holds a single digest, and removing that digest from its other cells can make those pure too. If decoding fails,
both tables are rebuilt with more cells.

Tables are stored as arrays of their non-empty cells. All operations are column expressions, so no shuffle is needed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    pmod,
    raise_error,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from kerfwise.llm.expressions import bind, null_to_empty, select_texts

NUM_HASHES = 3
# Cells per hash function, enough to decode about 30 differing paragraphs.
DEFAULT_WIDTH = 16
# Each retry quadruples the cell count. Empty cells are not stored, so the last retry can use billions.
MAX_RETRIES = 14
PEELING_STEPS = 10

_CELL_FIELDS = {"cell": "bigint", "count": "int", "digest": "bigint", "checksum": "int"}


def fingerprint_documents(docs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Return ``doc_id``, ``n_paragraphs`` and ``fingerprint`` for each row, including duplicates and null ids.

    Null or empty text has no paragraphs. A fingerprint has at most ``3 * width`` cells, regardless of text length.
    Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    digests = select_texts(docs).select(
        "doc_id", paragraph_digests("text").alias("digests")
    )
    fingerprint = _serialize_fingerprint(
        _merge_cells(_build_insertions(col("digests"), 1, lit(width))), width
    )
    return digests.select(
        "doc_id",
        size("digests").alias("n_paragraphs"),
        fingerprint.alias("fingerprint"),
    )


def paragraph_digests(text: Column | str) -> Column:
    """Return the ``xxhash64`` of each distinct paragraph, defined as non-empty text between line breaks."""
    paragraphs = array_remove(
        split(replace(null_to_empty(text), lit("\r"), lit("\n")), "\n"), ""
    )
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def compare_fingerprints(
    pairs: DataFrame, old_col: str, new_col: str, output_col: str = "difference"
) -> DataFrame:
    """Diff two columns of serialized fingerprints into a struct ``output_col`` of ``removed`` and ``added`` digests.

    The struct is null if either fingerprint is null, their widths differ, or the difference is too large to decode
    at that width.
    """
    old_width, new_width = (
        substring_index(column, "|", 1).cast("bigint") for column in (old_col, new_col)
    )
    diff_table = struct(
        _subtract(
            _parse_fingerprint(col(old_col)), _parse_fingerprint(col(new_col))
        ).alias("cells"),
        old_width.alias("width"),
    )
    return _apply_column_steps(
        pairs.withColumn(output_col, when(old_width == new_width, diff_table)),
        output_col,
        lambda difference: _peel(difference.cells, difference.width),
        lambda decoded: when(
            decoded.isNotNull(), struct(*_split_removed_added(decoded))
        ),
    )


def compare_versions(
    pairs: DataFrame,
    old_col: str,
    new_col: str,
    output_col: str = "difference",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Fingerprint two text columns and decode their difference, retrying with larger tables if decoding fails.

    Adds or replaces the struct column ``output_col``, which holds ``old_fingerprint``, ``new_fingerprint``, the sorted
    paragraph digests ``removed`` and ``added``, the number of ``retries``, and ``likeness``, the Jaccard similarity of
    the paragraph sets. Null text is treated as empty, and two texts without paragraphs have similarity 1. Runs in
    O(n log n) for n paragraphs. Rows are processed independently, and empty input returns an empty DataFrame.
    """

    def build_tables(digests: Column) -> Column:
        tables = transform(
            digests,
            lambda version_digests: _merge_cells(
                _build_insertions(version_digests, 1, lit(width))
            ),
        )
        return struct(digests.alias("digests"), tables.alias("tables"))

    def decode_difference(pair: Column) -> Column:
        decoded = _peel(_subtract(pair.tables[0], pair.tables[1]), lit(width))
        return pair.withField("attempt", _build_attempt(decoded, lit(0)))

    def retry_with_larger_tables(pair: Column) -> Column:
        def retry(attempt: Column, retry_number: Column) -> Column:
            retry_width = (width * F.pow(lit(4), retry_number)).cast("bigint")
            entries = concat(
                _build_insertions(pair.digests[0], 1, retry_width),
                _build_insertions(pair.digests[1], -1, retry_width),
            )
            return when(
                attempt.found.isNull(),
                _build_attempt(_peel(_merge_cells(entries), retry_width), retry_number),
            ).otherwise(attempt)

        return pair.withField(
            "attempt",
            aggregate(sequence(lit(1), lit(MAX_RETRIES)), pair.attempt, retry),
        )

    def build_result(pair: Column) -> Column:
        removed, added = _split_removed_added(
            coalesce(
                pair.attempt.found, raise_error("even the largest table did not peel")
            )
        )
        old_count = size(pair.digests[0])
        return struct(
            _serialize_fingerprint(pair.tables[0], width).alias("old_fingerprint"),
            _serialize_fingerprint(pair.tables[1], width).alias("new_fingerprint"),
            removed,
            added,
            pair.attempt.retries.alias("retries"),
            coalesce(
                try_divide(old_count - size(removed), old_count + size(added)), lit(1.0)
            ).alias("likeness"),
        )

    with_digests = pairs.withColumn(
        output_col, array(paragraph_digests(old_col), paragraph_digests(new_col))
    )
    return _apply_column_steps(
        with_digests,
        output_col,
        build_tables,
        decode_difference,
        retry_with_larger_tables,
        build_result,
    )


def _apply_column_steps(
    df: DataFrame, col_name: str, *steps: Callable[[Column], Column]
) -> DataFrame:
    """Apply each step in its own projection. A single expression would nest lambdas too deeply for Spark's analyzer."""
    for step in steps:
        df = df.withColumn(col_name, bind(col(col_name), step))
    return df


def _build_attempt(decoded: Column, retries: Column) -> Column:
    return struct(decoded.alias("found"), retries.alias("retries"))


def _split_removed_added(items: Column) -> tuple[Column, Column]:
    def select_digests(count: int) -> Column:
        return sort_array(
            F.filter(items, lambda item: item["count"] == count).getField("digest")
        )

    return select_digests(1).alias("removed"), select_digests(-1).alias("added")


def _cell(*values: Column) -> Column:
    return struct(
        *(
            value.cast(data_type).alias(name)
            for value, (name, data_type) in zip(values, _CELL_FIELDS.items())
        )
    )


def _build_cell_entries(digest: Column, count: Column, width: Column) -> Column:
    """Build one cell entry per hash function for a digest. The hash functions map to disjoint sets of cells."""
    cell_ids = (
        pmod(xxhash64(digest, lit(hash_index)), width) * NUM_HASHES + hash_index
        for hash_index in range(NUM_HASHES)
    )
    return array(
        *(_cell(cell_id, count, digest, F.hash(digest)) for cell_id in cell_ids)
    )


def _build_insertions(digests: Column, count: int, width: Column) -> Column:
    return flatten(
        transform(
            digests, lambda digest: _build_cell_entries(digest, lit(count), width)
        )
    )


def _subtract(old_table: Column, new_table: Column) -> Column:
    negated = transform(
        new_table,
        lambda cell: _cell(cell.cell, -cell["count"], cell.digest, cell.checksum),
    )
    return _merge_cells(concat(old_table, negated))


def _merge_cells(entries: Column) -> Column:
    """Aggregate entries by cell id and drop cells whose entries cancel out."""

    def combine_entries(left: Column, right: Column) -> Column:
        xor_sums = (
            left[field].bitwiseXOR(right[field]) for field in ("digest", "checksum")
        )
        return _cell(right.cell, left["count"] + right["count"], *xor_sums)

    def merge_sorted(sorted_entries: Column) -> Column:
        def aggregate_runs(run_ends: Column) -> Column:
            def aggregate_run(end: Column, run_index: Column) -> Column:
                positions = sequence(
                    coalesce(get(run_ends, run_index - 1) + 1, lit(0)), end
                )
                return aggregate(
                    positions,
                    _cell(*[lit(0)] * 4),
                    lambda acc, i: combine_entries(acc, sorted_entries[i]),
                )

            return transform(run_ends, aggregate_run)

        end_markers = transform(
            sorted_entries,
            lambda entry, i: when(
                ~entry.cell.eqNullSafe(get(sorted_entries, i + 1).cell), i
            ),
        )
        return bind(F.filter(end_markers, lambda i: i.isNotNull()), aggregate_runs)

    return F.filter(
        bind(sort_array(entries), merge_sorted),
        lambda cell: (cell["count"] != 0) | (cell.digest != 0),
    )


def _peel(table: Column, width: Column) -> Column:
    """Decode a difference table into ``digest`` and ``count`` (1 or -1) structs, or null if decoding is incomplete."""

    def build_state(cells: Column, decoded: Column) -> Column:
        return struct(cells.alias("cells"), decoded.alias("found"))

    def peel_step(state: Column, _: Column) -> Column:
        def remove_items(items: Column) -> Column:
            deletions = flatten(
                transform(
                    items,
                    lambda item: _build_cell_entries(
                        item.digest, -item["count"], width
                    ),
                )
            )
            next_state = build_state(
                _merge_cells(concat(state.cells, deletions)), concat(state.found, items)
            )
            return when(size(items) > 0, next_state)

        pure_cells = F.filter(
            state.cells,
            lambda cell: (F.abs(cell["count"]) == 1)
            & (F.hash(cell.digest) == cell.checksum),
        )
        pure_items = transform(
            pure_cells,
            lambda cell: struct(
                cell.digest.alias("digest"), cell["count"].alias("count")
            ),
        )
        return when(
            size(state.cells) > 0, bind(_distinct_structs(pure_items), remove_items)
        ).otherwise(state)

    initial_state = build_state(
        table, array().cast("array<struct<digest:bigint,count:int>>")
    )
    steps = sequence(lit(1), lit(PEELING_STEPS))
    return aggregate(
        steps,
        initial_state,
        peel_step,
        lambda final_state: when(size(final_state.cells) == 0, final_state.found),
    )


def _distinct_structs(items: Column) -> Column:
    """Deduplicate an array of structs by sorting, avoiding the pairwise comparisons of ``array_distinct``."""
    return bind(
        sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items, lambda item, i: ~item.eqNullSafe(get(sorted_items, i - 1))
        ),
    )


def _serialize_fingerprint(table: Column, width: int) -> Column:
    cells = transform(
        table, lambda cell: concat_ws(",", *(cell[field] for field in _CELL_FIELDS))
    )
    return concat_ws("|", lit(str(width)), cells)


def _parse_fingerprint(fingerprint: Column) -> Column:
    cells = transform(
        F.filter(split(fingerprint, r"\|"), lambda _, i: i > 0),
        lambda cell: split(cell, ","),
    )
    return transform(
        cells, lambda values: _cell(*(values[i] for i in range(len(_CELL_FIELDS))))
    )
