"""The twelve-field schema of a return, and the column groups used by the validation rules."""

NAME_COLUMNS = ("region", "province", "town")

# These columns can arrive with stray letters and signs, so only all-digit values are valid.
DIGITS_ONLY_COLUMNS = ("electors", "electors_m", "voters")
SPOILT_BALLOT_COLUMNS = ("votes_blank", "votes_invalid", "votes_contested")
BALLOT_COLUMNS = ("votes_yes", "votes_no", *SPOILT_BALLOT_COLUMNS)
COUNT_COLUMNS = (*DIGITS_ONLY_COLUMNS, "voters_m", *BALLOT_COLUMNS)

# No real town has a zero in any of these columns.
NONZERO_COLUMNS = ("voters", "voters_m", "votes_yes", "votes_no")

# Field order used in both files and messages.
FIELDS = (*NAME_COLUMNS, *COUNT_COLUMNS)
RAW_SCHEMA = ", ".join(f"{field} string" for field in FIELDS)
NAMES_SCHEMA = ", ".join(f"{column} string" for column in NAME_COLUMNS)
COUNTS_SCHEMA = ", ".join(f"{column} bigint" for column in COUNT_COLUMNS)

# A message is uniquely identified by its topic, partition and offset.
PARTITION_KEYS = ("topic", "partition_no")
MESSAGE_KEYS = (*PARTITION_KEYS, "msg_offset")

# Header row of an input file.
FILE_HEADER = (
    "DESCREGIONE;DESCPROVINCIA;DESCCOMUNE;ELETTORI;ELETTORI_M;VOTANTI;VOTANTI_M;"
    "NUMVOTISI;NUMVOTINO;NUMVOTIBIANCHI;NUMVOTINONVALIDI;NUMVOTICONTESTATI"
)
