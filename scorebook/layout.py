"""Log format constants: directory layout, record structure and field types."""

# Folders that directly contain log files.
LOG_FOLDERS = ("events", "ngl_b", "ngl_e", "allstar")

# Warehouse table for the staged log, if the job persists it.
STAGED_LOG = "events_initial"

# String fields of a record. The first is a tag that determines how to interpret the others.
FIELDS = ("event_type", "col2", "col3", "col4", "col5", "col6", "col7")

# Tag of the record that starts a game's block. No other record contains the game ID.
HEADER_TAG = "id"

ROSTER_TAGS = ("start", "sub")

# Maps each adjustment tag to its published label and the map keys of its two fields.
# The last label is intentionally misspelt: existing queries filter on that spelling.
ADJUSTMENT_KINDS = {
    "badj": ("Batter Adjustment", "player_id", "hand"),
    "padj": ("Pitcher Adjustment", "player_id", "hand"),
    "ladj": ("Lineup Adjustment", "batting_team", "batting_order_position"),
    "radj": ("Runner Adjustment", "player_id", "base"),
    "presadj": ("Pitcher Responsiblity Adjustment", "player_id", "base"),
}

# Tags whose records are always published to a table. Whether a comment is published also depends on its text.
ALWAYS_PUBLISHED_TAGS = ("play", "info", "data", *ROSTER_TAGS, *ADJUSTMENT_KINDS)

KNOWN_TAGS = (HEADER_TAG, "com", *ALWAYS_PUBLISHED_TAGS)

# Marker in a record's second field that identifies an umpire change.
UMPIRE_CHANGE_MARK = "umpchange"

# Info keys that game_info casts, grouped by target type. All other values remain strings.
INFO_TYPES = {
    "smallint": ["number", "temp", "timeofgame", "windspeed"],
    "int": ["attendance"],
    "date": ["date"],
    "timestamp": ["inputtime"],
}

# Placeholder ID that scorers use for an unidentified player.
UNKNOWN_PLAYER = "unknown"
