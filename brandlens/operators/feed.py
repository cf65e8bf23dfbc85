"""Feed validation and the per-status columns the classifier needs.

``validate_feed`` parses each record's JSON once, with a declared schema whose
fields are VARIANT so that an absent key, a JSON null and a value of the wrong
type can be told apart, and gives every record either the status columns or
the first reason it fails:

1. ``malformed``: value null, not valid JSON, or not a JSON object;
2. ``missing_field``: ``id_str``, ``created_at``, ``text`` or ``user`` absent or null
   (limit and delete notices end here);
3. ``bad_id``: ``id_str`` not 1 to 19 ASCII digits within BIGINT;
4. ``bad_time``: ``created_at`` not ``EEE MMM dd HH:mm:ss Z yyyy``;
5. ``bad_type``: ``text`` not a string or ``user`` not an object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandlens.functions.brands import first_brand
from brandlens.functions.dates import feed_instant, feed_local_date
from brandlens.functions.text import ascii_fold, whole_word_pattern

RECORD_KEY = ["kafka_partition", "kafka_offset"]

# The part of a status message the jobs read; everything else is skipped by the parser.
STATUS_JSON_SCHEMA = (
    "id_str variant, created_at variant, text variant, user variant, "
    "quoted_status variant, lang variant, retweet_count variant, "
    "favorite_count variant, _corrupt string"
)

PARSED_COLUMNS = [
    "kafka_partition", "kafka_offset", "id", "created_at", "created_date", "text",
    "quoted_text", "user_id", "user_location", "lang", "retweet_count", "fav_count",
]


# Only what the JSON standard allows.
JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def allow_repeated_keys(feed: DataFrame) -> None:
    """Let the session's JSON values repeat a key, which JSON permits; the last value counts."""
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def keep_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """The ``rows`` that meet a condition on columns parsed from their messages.

    Spark moves a plain filter ahead of the parsing, which then runs anew for every field that the condition
    needs.  Here each row goes through an array that only rows to keep have, so its message is parsed once.
    """
    return rows.select(F.inline(F.when(condition, F.array(F.struct(*rows.columns)))))


def _absent_or_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def _as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _is_object(value: Column) -> Column:
    """Whether a message that parses is one JSON object, with nothing but white space around it."""
    trimmed = F.btrim(value, F.lit(" \t\n\r"))
    braces = trimmed.startswith("{") & trimmed.endswith("}")
    # Text after the object would else go unnoticed.
    one_value = F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False))
    return braces & one_value


def validate_feed(feed: DataFrame) -> DataFrame:
    """Parse every record; add the status columns and ``reason`` (null when valid).

    Keeps ``kafka_ts`` and the raw ``value``.  One output row per input row;
    callers remove copies.  The JSON is parsed once; values used by several
    checks are computed once in a first projection.
    """
    allow_repeated_keys(feed)
    j = F.from_json("value", STATUS_JSON_SCHEMA, JSON_OPTIONS)
    df = feed.select("kafka_partition", "kafka_offset", "kafka_ts", "value", j.alias("j"))
    id_str = _as_string(F.col("j.id_str"))
    created_raw = _as_string(F.col("j.created_at"))
    location = F.try_variant_get(F.col("j.user"), "$.location", "variant")
    df = df.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        "value",
        (F.col("value").isNull() | F.col("j._corrupt").isNotNull() | ~_is_object(F.col("value"))).alias("_malformed"),
        (
            _absent_or_null(F.col("j.id_str"))
            | _absent_or_null(F.col("j.created_at"))
            | _absent_or_null(F.col("j.text"))
            | _absent_or_null(F.col("j.user"))
        ).alias("_missing"),
        F.when(id_str.rlike("^[0-9]{1,19}\\z"), id_str.try_cast("bigint")).alias("id"),
        feed_instant(created_raw).alias("created_at"),
        created_raw.alias("_created_raw"),
        F.coalesce(
            (F.schema_of_variant(F.col("j.text")) == "STRING")
            & F.try_variant_get(F.col("j.user"), "$", "struct<id variant>").isNotNull(),
            F.lit(False),
        ).alias("_types_ok"),
        _as_string(F.col("j.text")).alias("text"),
        F.try_variant_get(F.col("j.quoted_status"), "$.text", "string").alias("quoted_text"),
        F.try_variant_get(F.col("j.user"), "$.id", "bigint").alias("user_id"),
        F.when(location.isNull(), F.lit("None"))
        .when(F.is_variant_null(location), F.lit(None).cast("string"))
        .otherwise(_as_string(location))
        .alias("user_location"),
        _as_string(F.col("j.lang")).alias("lang"),
        F.coalesce(F.try_variant_get(F.col("j.retweet_count"), "$", "bigint"), F.lit(0)).alias("retweet_count"),
        F.coalesce(F.try_variant_get(F.col("j.favorite_count"), "$", "bigint"), F.lit(0)).alias("fav_count"),
    )
    reason = (
        F.when(F.col("_malformed"), F.lit("malformed"))
        .when(F.col("_missing"), F.lit("missing_field"))
        .when(F.col("id").isNull(), F.lit("bad_id"))
        .when(F.col("created_at").isNull(), F.lit("bad_time"))
        .when(~F.col("_types_ok"), F.lit("bad_type"))
    )
    local_date = F.when(
        F.col("created_at").isNotNull(),
        F.try_to_date(
            F.concat_ws(" ", F.substring("_created_raw", 5, 6), F.substring("_created_raw", -4, 4)), "MMM dd yyyy"
        ),
    )
    return df.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        "value",
        reason.alias("reason"),
        "id",
        "created_at",
        local_date.alias("created_date"),
        "text",
        "quoted_text",
        "user_id",
        "user_location",
        "lang",
        "retweet_count",
        "fav_count",
    )


def valid_records(feed: DataFrame) -> DataFrame:
    """The records of :func:`validate_feed` that are valid statuses."""
    return keep_computed(validate_feed(feed), F.col("reason").isNull())


def parse_statuses(feed: DataFrame) -> DataFrame:
    """Valid statuses, one row per distinct (kafka_partition, kafka_offset)."""
    return valid_records(feed).select(*PARSED_COLUMNS).dropDuplicates(RECORD_KEY)


def quarantine(feed: DataFrame) -> DataFrame:
    """Rejected records with their reason, one row per distinct (kafka_partition, kafka_offset)."""
    return rejected_records(validate_feed(feed))


def rejected_records(checked: DataFrame) -> DataFrame:
    """The quarantine rows of already validated records (the output of :func:`validate_feed`)."""
    checked = checked.select("kafka_partition", "kafka_offset", "kafka_ts", "value", "reason")
    return keep_computed(checked, F.col("reason").isNotNull()).dropDuplicates(RECORD_KEY)


def checked_once(feed: DataFrame) -> DataFrame:
    """Validate the feed for several outputs at once, keeping the raw value only for rejected records.

    Persisted, so the JSON is parsed once for both the posts and the
    quarantine; valid records keep their parsed columns, not their message.
    """
    checked = validate_feed(feed)
    checked = checked.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    return checked.persist()


def _objects(feed: DataFrame, schema: str) -> DataFrame:
    """Records whose value is a JSON object, with its fields of ``schema`` as ``j``."""
    allow_repeated_keys(feed)
    j = F.from_json("value", f"{schema}, _corrupt string", JSON_OPTIONS)
    df = feed.select("kafka_partition", "kafka_offset", "value", j.alias("j"))
    return df.filter(F.col("value").isNotNull() & F.col("j._corrupt").isNull() & _is_object(F.col("value")))


def withdrawn_ids(feed: DataFrame) -> DataFrame:
    """``id`` of every status that a delete notice withdraws, once each.

    A notice is a JSON object with the text ``delete.status.id_str``, 1 to 19 ASCII digits within BIGINT.
    """
    named = F.try_variant_get(F.col("j.delete"), "$.status.id_str", "variant")
    digits = F.when(F.schema_of_variant(named) == "STRING", _as_string(named))
    ids = _objects(feed, "delete variant").select(F.when(digits.rlike("^[0-9]{1,19}\\z"), digits.try_cast("bigint")).alias("id"))
    return ids.where("id is not null").distinct()


def timestamp_readings(feed: DataFrame) -> DataFrame:
    """Every JSON-object record with a string ``created_at``: the raw text, its instant and local date."""
    is_string = F.schema_of_variant(F.col("j.created_at")) == "STRING"
    raw = _as_string(F.col("j.created_at"))
    return (
        _objects(feed, "created_at variant")
        .filter(F.coalesce(is_string, F.lit(False)))
        .select(
            "kafka_partition",
            "kafka_offset",
            raw.alias("raw"),
            feed_instant(raw).alias("created_at"),
            feed_local_date(raw).alias("created_date"),
        )
        .dropDuplicates(RECORD_KEY)
    )


def tag_brands(statuses: DataFrame, brands: list[str]) -> DataFrame:
    """Add ``brand`` (own text first, then the quoted text) and ``via_quote``."""
    own = first_brand(F.col("text"), brands)
    quoted = first_brand(F.col("quoted_text"), brands)
    return statuses.withColumn("_own_brand", own).select(
        "*",
        F.coalesce(F.col("_own_brand"), quoted).alias("brand"),
    ).withColumn(
        "via_quote",
        F.when(F.col("_own_brand").isNotNull(), F.lit(False)).when(F.col("brand").isNotNull(), F.lit(True)),
    ).drop("_own_brand")


def fold_texts(statuses: DataFrame) -> DataFrame:
    """Add ``folded``: the status text transliterated to ASCII."""
    return statuses.withColumn("folded", ascii_fold(F.col("text")))


def track_filter(statuses: DataFrame, keywords: list[str], languages: list[str] | None = None) -> DataFrame:
    """Statuses in the given languages that mention a keyword as a whole word, ignoring case."""
    pattern = whole_word_pattern(keywords)
    hit = F.coalesce(F.col("text").rlike(pattern), F.lit(False)) | F.coalesce(
        F.col("quoted_text").rlike(pattern), F.lit(False)
    )
    out = statuses.filter(hit)
    if languages is not None:
        out = out.filter(F.col("lang").isin(languages))
    return out


def with_full_text(checked: DataFrame) -> DataFrame:
    """Valid statuses that carry their full text beside the one that was cut off, as ``full_text``.

    ``checked`` is the output of :func:`validate_feed`.
    """
    extended = F.from_json("value", "extended_tweet variant", JSON_OPTIONS)["extended_tweet"]
    full = F.try_variant_get(extended, "$.full_text", "variant")
    valid = checked.filter(F.col("reason").isNull()).withColumn("_full", full)
    is_string = F.coalesce(F.schema_of_variant("_full") == "STRING", F.lit(False))
    return valid.filter(is_string).withColumn("full_text", _as_string(F.col("_full"))).drop("_full")
