"""Defaults of the counting job.

Every operator takes these as parameters, so a caller can change any of them.
"""

# Timestamp text layout of the wire events (read as UTC).
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Kafka connection and topic the live job reads.
KAFKA_BOOTSTRAP = "localhost:9092"
KAFKA_TOPIC = "user_behavior"

# Behaviour values that mean a purchase and a page view.
BEHAVIOR_BUY = "buy"
BEHAVIOR_VIEW = "pv"
BEHAVIOR_CART = "cart"
COUNTED_BEHAVIORS = (BEHAVIOR_BUY, BEHAVIOR_VIEW)

# All behaviours the store emits, for the generalised per-behaviour counts.
ALL_BEHAVIORS = ("pv", "cart", "fav", "buy")

# Sliding window of the main job: 60 s long, a new one every 30 s.
WINDOW_SIZE = "60 seconds"
WINDOW_SLIDE = "30 seconds"

# Sliding window of the short-window variant: 20 s long, every 10 s.
SHORT_WINDOW_SIZE = "20 seconds"
SHORT_WINDOW_SLIDE = "10 seconds"

# Size and slide of windows counted together: the short, the main and the hourly ones.
WINDOW_LENGTHS_MS = ((20_000, 10_000), (60_000, 30_000), (3_600_000, 3_600_000))

# Bounded out-of-orderness of the event-time watermark.
WATERMARK_DELAY = "100 milliseconds"

# Search service, the index names of the three feeds, and the purchase-only index.
ELASTIC_HOST = "http://127.0.0.1:9200"
INDEX_FULL = "idx_full"
INDEX_BUY = "idx_bay"
INDEX_VIEW = "idx_show"
INDEX_PURCHASE_ONLY = "output_test"
# Daily totals of the full index.
INDEX_DAILY = "idx_daily"
COUNT_INDICES = (INDEX_FULL, INDEX_BUY, INDEX_VIEW)

# Bulk writes: at most this many documents per request.
BULK_MAX_ACTIONS = 1000

# Names of the SQL tables declared over the purchase and view indices.
SQL_TABLE_PURCHASES = "t_ItemBay"
SQL_TABLE_VIEWS = "t_ItemShow"

# Consumer group of the counting job in the offsets commit log.
COUNTING_CONSUMER_GROUP = "item-window-counter"
