"""Column names and constants shared by the capture format, tables and reports."""

CAPTURE_SUFFIX = "_train.pcap.csv"

# Keywords matched against a capture's base name. The first match determines its category.
CATEGORY_KEYWORDS = ("Benign", "Spoofing", "Recon", "MQTT", "DDoS", "DoS")
UNKNOWN_CATEGORY = "Unknown"
BENIGN_CATEGORY = "Benign"
# The order of class scores and of the per-category columns in result files.
CATEGORIES = tuple(sorted(CATEGORY_KEYWORDS))

# Flow features, in table column order.
FEATURES = tuple("""
    header_length protocol_type duration rate src_rate dst_rate
    fin_share syn_share rst_share psh_share ack_share ece_share cwr_share
    ack_pkts syn_pkts fin_pkts rst_pkts
    app_http app_tls app_dns app_telnet app_smtp app_ssh app_mqtt
    net_tcp net_udp net_dhcp net_arp net_icmp net_igmp net_ip net_llc
    size_sum size_min size_max size_mean size_std tot_size iat
    number magnitue radius covariance variance weight
    """.split())

# Window statistics that may leak the label. "magnitue" matches the spelling in the capture files.
SUSPECT_FEATURES = ("number", "magnitue", "radius", "covariance", "variance", "weight")

# Capture headers that differ from their feature's name.
_SPECIAL_HEADERS = {
    "header_length": "Header_Length",
    "protocol_type": "Protocol Type",
    "duration": "Duration",
    "rate": "Rate",
    "tot_size": "Tot size",
    "iat": "IAT",
    "number": "Number",
    "magnitue": "Magnitue",
    "radius": "Radius",
    "covariance": "Covariance",
    "variance": "Variance",
    "weight": "Weight",
}
STANDARD_HEADERS = {
    feature: _SPECIAL_HEADERS.get(feature, feature) for feature in FEATURES
}
HEADER_TO_FEATURE = {header: feature for feature, header in STANDARD_HEADERS.items()}

LABEL_COLUMNS = ("category", "attack_type")
# Candidate keys that identify a row, in order of preference. They are never used as features.
ROW_KEYS = (("flow_id",), ("row_id",), ("file_path", "line_no"))
INDICATOR_PREFIX = "Proto_"
# Metadata columns added by jobs. Feature names must not collide with them.
_METADATA_COLUMNS = ("source_file", "split_name", "fold_no", "proto_column", "batch_no")
RESERVED_COLUMNS = (*LABEL_COLUMNS, *sum(ROW_KEYS, ()), *_METADATA_COLUMNS)

SPLIT_NAMES = ("train", "val", "test")
# Model names in result files: SGD (linear model), RF (random forest) and LSTM (neural network).
BASE_MODELS = ("SGD", "RF", "LSTM")
CLASS_METRICS = ("precision", "recall", "f1")

DEFAULT_SEED = 42
DEFAULT_FOLDS = 5
# Stop training after this many consecutive epochs without an improvement in validation loss.
EARLY_STOPPING_PATIENCE = 3


def metric_column(category: str, metric: str) -> str:
    """Return the model comparison column name for a category and metric, such as ``ddos_recall``."""
    return f"{category.lower()}_{metric}"
