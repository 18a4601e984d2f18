"""Declared schemas of the raw inputs and a reader that applies them.

Every table is read with an explicit ``StructType``.  Besides avoiding a
schema-inference pass, declaring ``TimestampType`` makes zone-less Parquet
timestamps load as UTC instants regardless of the session time zone, which is
how the business stores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS, I, L, DB = (
    T.StringType(),
    T.DateType(),
    T.TimestampType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_FLAG_COLUMNS_1 = [
    "subs_valid_ind",
    "new_acquisition_ind",
    "reinstate_ind",
    "gross_add_ind",
    "closing_active_ind",
    "cancelled_subs_ind",
    "intraday_transfer_ind",
    "ended_intraday_transfer_ind",
    "churn_ind",
    "churned_subs_ind",
    "total_subs_ind",
]
_FLAG_COLUMNS_2 = [
    "is_free_trial_success",
    "free_trial_converted_today_ind",
    "free_trial_eligible_from_today_ind",
    "free_trial_eligible_subs_ind",
    "free_trial_converted_subs_ind",
]

SUBSCRIPTION_DAYS = _struct(
    ("user_id", S),
    ("subscription_id", S),
    ("report_date", D),
    ("batch_year", S),
    ("batch_month", S),
    ("batch_day", S),
    ("subs_product", S),
    *[(c, I) for c in _FLAG_COLUMNS_1],
    ("subs_start_timestamp", TS),
    ("subs_paid_ind", I),
    ("subs_campaign_id", S),
    ("subs_campaign_redemption_code", S),
    ("source", S),
    ("subs_payment_provider", S),
    *[(c, I) for c in _FLAG_COLUMNS_2],
    ("ad_strategy", S),
)

CAPABILITY_GRANTS = _struct(
    ("user_capability_id", S),
    ("user_id", S),
    ("realm", S),
    ("capability_definition_id", S),
    ("capability_name", S),
    ("active_from", TS),
    ("active_to", TS),
    ("created_timestamp", TS),
    ("batch_year", S),
    ("batch_month", S),
    ("batch_day", S),
)

VIEWING_DAYS = _struct(
    ("user_id", S),
    ("ecid", S),
    ("date", D),
    ("end_of_week", D),
    ("login_status", S),
    ("ad_minutes", DB),
    ("content_minutes", DB),
    ("total_minutes", DB),
    ("stream_starts", I),
)

CONTENT_VIEWING = _struct(
    ("user_id", S),
    ("ecid", S),
    ("date", D),
    ("login_status", S),
    ("video_id", S),
    ("source_network", S),
    ("app_brand", S),
    ("series_name", S),
    ("primary_genre", S),
    ("total_ad_minutes", DB),
    ("total_total_minutes", DB),
)

VIEWER_PROFILES = _struct(
    ("user_id", S),
    ("cord_status", S),
    ("segment_name", S),
    ("female", I),
    ("age", T.DecimalType(5, 2)),
    ("contact_email", S),
)

AB_ASSIGNMENT = _struct(("ecid", S), ("icc", S))

APP_EVENTS = T.StructType(
    [
        T.StructField("uuid", S),
        T.StructField("timestamp", S),
        T.StructField("received_timestamp", TS),
        T.StructField("dt", S),
        T.StructField("version", S),
        T.StructField("type", S),
        T.StructField("subType", S),
        T.StructField(
            "session",
            _struct(("userId", S), ("platform", S), ("authType", S), ("flow", S)),
        ),
        T.StructField("session_json", S),
        T.StructField(
            "payload",
            _struct(
                ("location", S),
                ("targetText", S),
                ("targetURI", S),
                ("element", S),
                ("screenName", S),
                ("screenURI", S),
                ("referringScreenLocation", S),
                ("type", S),
                ("severity", S),
                ("code", S),
                ("name", S),
                ("message", S),
                ("errorAction", T.ArrayType(S)),
                ("productAttributes", _struct(("name", S), ("version", S))),
                (
                    "clientAttributes",
                    _struct(("id", S), ("os", _struct(("version", S)))),
                ),
            ),
        ),
    ]
)

SIGNUP_FEED = _struct(
    ("file_name", S),
    ("line_no", L),
    ("event", S),
    ("email", S),
    ("timestamp", S),
    ("properties", S),
)

AD_SESSIONS = _struct(
    ("event_id", L),
    (
        "api",
        _struct(
            (
                "request",
                _struct(("uri", S), ("headers", _struct(("x_request_query_params", S)))),
            ),
            (
                "response",
                _struct(
                    ("epoch", DB),
                    (
                        "body",
                        _struct(
                            ("vendorAttributes", _struct(("sid", S))),
                            ("cuePoints", T.ArrayType(DB)),
                        ),
                    ),
                ),
            ),
        ),
    ),
    ("ad_count", I),
)

SOCIAL_RESPONSES = _struct(
    ("response_id", L),
    ("platform", S),
    ("endpoint", S),
    ("metric", S),
    ("label_id", S),
    ("requested_at", TS),
    ("body", S),
)

TITLE_CATALOG = _struct(
    ("video_id", S),
    ("series_name", S),
    ("source_network", S),
    ("primary_genre", S),
    ("premiere_date", D),
    ("batch_date", D),
)

SUB_ATTRIBUTION = _struct(
    ("user_id", S),
    ("date", D),
    ("video_digital_id", S),
    ("sub_source", S),
    ("new_subscriber_share", DB),
)

SCHEMAS: dict[str, T.StructType] = {
    "subscription_days": SUBSCRIPTION_DAYS,
    "capability_grants": CAPABILITY_GRANTS,
    "viewing_days": VIEWING_DAYS,
    "content_viewing": CONTENT_VIEWING,
    "viewer_profiles": VIEWER_PROFILES,
    "ab_assignment": AB_ASSIGNMENT,
    "app_events": APP_EVENTS,
    "signup_feed": SIGNUP_FEED,
    "ad_sessions": AD_SESSIONS,
    "social_responses": SOCIAL_RESPONSES,
    "title_catalog": TITLE_CATALOG,
    "sub_attribution": SUB_ATTRIBUTION,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the raw tables of one data folder.

    ``Tables(spark, base).viewing_days`` returns the table as a DataFrame; the
    read is planned, not executed.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def read_table_stream(
    spark: SparkSession, folder: str, name: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files under ``folder``.

    The table is one file or a folder of part files.  ``glob`` selects other files
    of ``folder`` instead; every file is processed once per checkpoint.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if glob is None and files.exists(path) and files.getFileStatus(path).isDirectory():
        folder, glob = table_path(folder, name), "*.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "pathGlobFilter", glob or f"{name}.parquet"
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
