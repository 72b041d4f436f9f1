"""Domain constants: sensor channels, features, cutting parameters and condition labels."""

# Logged channels: controller signals first, then vibration at the spindle and on the three axes, each as peak,
# RMS, crest factor, displacement and velocity.
CHANNELS = (
    "s_axis_load",
    "spindle_speed",
    "x_axis_load",
    "x_position",
    "y_axis_load",
    "y_position",
    "z_axis_load",
    "z_position",
    "energy",
    "watt",
    "feed_rate",
    "smapeak",
    "smarms",
    "smcrest",
    "smdisp",
    "smvrms",
    "xmapeak",
    "xmarms",
    "xmcrest",
    "xmdisp",
    "xmvrms",
    "ymapeak",
    "ymarms",
    "ymcrest",
    "ymdisp",
    "ymvrms",
    "zmapeak",
    "zmarms",
    "zmcrest",
    "zmdisp",
    "zmvrms",
)
# Vibration RMS channels, which also get spectral features.
SPECTRAL_CHANNELS = ("smarms", "xmarms", "ymarms", "zmarms")

# Per-segment features: seven statistics for every channel, plus three FFT bands for each spectral channel.
STATISTICS = ("mean", "std", "rms", "min", "max", "kurtosis", "slope")
BANDS = ("band1", "band2", "band3")
SIGNAL_FEATURES = (
    *(f"{channel}__{statistic}" for channel in CHANNELS for statistic in STATISTICS),
    *(f"{channel}__fft_{band}" for channel in SPECTRAL_CHANNELS for band in BANDS),
)

# A run is one recording on one machine.
RUN_KEY_COLUMNS = ("machine", "dataset")

# Cutting parameter keys used in label files and requests: speed, depth, width, feed, flutes, diameter.
PARAMETER_KEYS = ("N", "ap", "ae", "F", "Z", "D")
PARAMETERS = tuple(f"param_{key.lower()}" for key in PARAMETER_KEYS)
DIRECTION_FLAGS = {"dir_up": "UP", "dir_down": "DOWN"}

# Cut condition labels: normal cutting, machining anomaly, tool defect.
LABEL_NAMES = {0: "正常切削", 1: "加工异常", 2: "刀具缺陷"}
NORMAL_LABEL = 0

# Process measurements. Requests include all of them except wear, which the remaining-life model infers.
REQUEST_MEASUREMENTS = ("air_temp_k", "process_temp_k", "speed_rpm", "torque_nm")
MEASUREMENTS = (*REQUEST_MEASUREMENTS, "wear_min")
TYPE_FLAGS = {"type_l": "L", "type_m": "M", "type_h": "H"}
DEFAULT_TYPE = "M"

# Thresholds in minutes: tool wear at end of life, and remaining life below which the tool should be replaced.
WEAR_LIMIT = 253.0
WARNING_MINUTES = 50.0

SEED = 42
