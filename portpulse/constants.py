"""Fixed values of the counter-log domain.

These are the values the collector, the training job and the live scorer
agree on; every operator takes them as defaults and accepts overrides.
"""

# OpenFlow OFPP_LOCAL: the switch's own management port, never user traffic.
MGMT_PORT = 4294967294

# Header of the five-column counter log, in file order.
LOG_COLUMNS = ["timestamp", "datapath", "port", "rx_bytes", "tx_bytes"]
LOG_HEADER = ",".join(LOG_COLUMNS)

# A series is one switch port.
SERIES = ["datapath", "port"]

# Congestion thresholds on received bytes per interval: below NORMAL_BELOW is
# Normal, below CONGESTED_FROM is High, anything else (the bound included) is
# Congested.
NORMAL_BELOW = 500_000
CONGESTED_FROM = 50_000_000
STATUS_NORMAL = "Normal"
STATUS_HIGH = "High"
STATUS_CONGESTED = "Congested"

# The collector polls every switch every 5 seconds.
POLL_SECONDS = 5

# Model inputs: five features in fixed order and the target.
FEATURES = ["rx_rate_lag1", "tx_rate_lag1", "tx_rate", "port", "datapath"]
TARGET = "rx_rate"
# Names of the features after the log transform, in the same order.
LOG_FEATURES = ["f_rx_lag", "f_tx_lag", "f_tx", "port", "datapath"]
SCALED_FEATURES = ["z_rx_lag", "z_tx_lag", "z_tx", "z_port", "z_datapath"]

# Model comparison settings: seeded 70/30 split and the four regressors.
SPLIT_SEED = 42
TEST_FRACTION = 0.3
TREE_DEPTH = 6
FOREST_TREES = 50
SVR_C = 100.0
SVR_EPSILON = 0.01
MODEL_ORDER = ["LinearRegression", "DecisionTree", "RandomForest", "SVR"]
