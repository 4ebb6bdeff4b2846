"""Thresholds, reason codes and fixed texts shared by every job.

The values define query results, so they live in one place and every
operator takes them as default arguments that callers may override.
"""

# Magnitude below which a delivery is routed to the dead-letter table.
NOISE_FLOOR = 1.0
# Magnitude at or above which an accepted delivery raises an alert.
ALERT_THRESHOLD = 4.5

# Dead-letter reasons written by the router.
NOISE_REASON = "low_magnitude_noise"
MALFORMED_REASON = "malformed_record"

# Envelope source tag and the partition keys used when a feature has no id.
ENVELOPE_SOURCE = "usgs"
MISSING_ID_KEY = "unknown"
REPLAY_KEY = "replay"

# Alert subject prefix, followed by the magnitude.
ALERT_SUBJECT_PREFIX = "Earthquake Alert | M "

# Message reported by the publisher when a feed document carries no features.
EMPTY_FEED_MESSAGE = "No earthquake data found"

# Replay actions and run statuses.
ACTION_SKIPPED = "skipped"
ACTION_REPLAYED = "replayed"
ACTION_DISCARDED = "discarded"
STATUS_COMPLETED = "completed"
STATUS_NO_MESSAGES = "no_messages"

# Messages handled by one capped replay run.
REPLAY_BATCH_CAP = 5

# Route names.
ROUTE_MALFORMED = "malformed"
ROUTE_DROPPED = "dropped"
ROUTE_DEAD = "dead"
ROUTE_ACCEPTED = "accepted"

# Batch cleaning bounds (inclusive).
MIN_BATCH_MAGNITUDE = 0.0
LAT_BOUNDS = (-90.0, 90.0)
LON_BOUNDS = (-180.0, 180.0)

# Earth radius used for great-circle distances, in km.
EARTH_RADIUS_KM = 6371.0

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
WEEK_MS = 604_800_000
