"""Column names and schemas of the snapshot tables."""

from pyspark.sql import types as T

# The nine snapshot columns, in the order the CSV deliveries carry them.
SNAPSHOT_FIELDS = [
    ("borrower_id", T.StringType()),
    ("loan_id", T.StringType()),
    ("country", T.StringType()),
    ("loan_issued_at", T.StringType()),
    ("report_date_local", T.StringType()),
    ("loan_duration", T.IntegerType()),
    ("outstanding_balance", T.DoubleType()),
    ("repaid_amount_day", T.DoubleType()),
    ("days_past_due", T.IntegerType()),
]
SNAPSHOT_COLUMNS = [name for name, _ in SNAPSHOT_FIELDS]
TEXT_COLUMNS = ["borrower_id", "loan_id", "country", "loan_issued_at", "report_date_local"]
INT_COLUMNS = ["loan_duration", "days_past_due"]
DOUBLE_COLUMNS = ["outstanding_balance", "repaid_amount_day"]
NUMERIC_COLUMNS = ["loan_duration", "outstanding_balance", "repaid_amount_day", "days_past_due"]

RAW_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in SNAPSHOT_FIELDS]
    + [T.StructField("received_at", T.TimestampNTZType(), True)]
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("archive_name", T.StringType(), False),
        T.StructField("delivered_at", T.TimestampNTZType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampNTZType(), False),
    ]
)

DISBURSEMENT_SCHEMA = T.StructType(
    [
        T.StructField("disbursement_id", T.LongType(), False),
        T.StructField("loan_id", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("amount", T.DoubleType(), False),
        T.StructField("paid_out_at", T.TimestampNTZType(), False),
    ]
)

CSV_HEADER = ",".join(SNAPSHOT_COLUMNS)
