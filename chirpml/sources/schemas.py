"""Declared schemas of the post sheets, feeds and topics.

Schemas are fixed and bound by position; nothing is inferred.  Numeric post
ids are 64-bit integers so that 19-digit ids survive.
"""

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()

# Binary abuse training sheet: id, label (1 abusive, 0 not), text.
BINARY_TRAIN = T.StructType(
    [T.StructField("id", S), T.StructField("label", D), T.StructField("tweet", S)]
)
# Unlabelled sheet to be scored.
UNLABELLED = T.StructType([T.StructField("id", S), T.StructField("tweet", S)])
# Answer sheet for the unlabelled sheet.
ANSWERS = T.StructType([T.StructField("id", S), T.StructField("label", D)])
# Annotator vote sheet; the label is the majority class (0 hate, 1 offensive, 2 neither).
VOTES = T.StructType(
    [
        T.StructField("id", L),
        T.StructField("count", D),
        T.StructField("hate_speech", D),
        T.StructField("offensive_language", D),
        T.StructField("neither", D),
        T.StructField("label", D),
        T.StructField("tweet", S),
    ]
)
# Headerless three-class sentiment sheet (0 negative, 2 neutral, 4 positive).
SENTIMENT = T.StructType(
    [
        T.StructField("label", D),
        T.StructField("id", L),
        T.StructField("date", S),
        T.StructField("flag", S),
        T.StructField("user_name", S),
        T.StructField("tweet", S),
    ]
)
# The live status feed.
LIVE_STATUS = T.StructType(
    [
        T.StructField("status_id", L),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lang", S),
        T.StructField("user_name", S),
        T.StructField("text", S),
        T.StructField(
            "place", T.StructType([T.StructField("lat", D), T.StructField("lon", D)])
        ),
    ]
)
# A record of a message topic, as a broker source delivers it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", S),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", L),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
# Word-form lexicon.
LEXICON = T.StructType(
    [T.StructField("form", S), T.StructField("lemma", S), T.StructField("pos", S)]
)
