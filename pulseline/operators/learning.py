"""Models with Spark ML: a text classifier for job alerts and topic clusters of
post texts."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, NGram, Normalizer, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseline.functions import parse_instant
from pulseline.session import ensure_checkpoint_dir

LABELS_FROM = "2025-06-06T00:00:00Z"
# Characters of text whose features one task holds.
TEXT_IN_A_TASK = 16_000_000
TOPICS = "topic int, posts long, job_alert_share double, likes long, avg_likes double, top_terms array<string>"
SCORES = "line_id long, position int, tweet_id string, score double, is_job_alert boolean"


def _text_features(n=5, features=1 << 16):
    """Character ``n``-grams of the lower-cased text, hashed: they catch keyword
    substrings inside longer words as well as whole words."""
    return [
        NGram(n=n, inputCol="_chars", outputCol="_grams"),
        HashingTF(inputCol="_grams", outputCol="features", numFeatures=features),
    ]


def _chars(df: DataFrame) -> DataFrame:
    """Characters of the lower-cased text; never NULL, since the optimizer may
    evaluate model stages before a NULL-text filter."""
    return df.withColumn("_chars", F.split(F.lower(F.coalesce(F.col("tweet_text"), F.lit(""))), ""))


def in_even_parts(texts: DataFrame) -> DataFrame:
    """``texts`` dealt out to tasks by their length. Features take many times the
    space of a text and are kept in memory while a model is fitted, so a large file
    that holds many short texts is too much for one task."""
    length = texts.agg(F.sum(F.length("tweet_text").cast("long"))).first()[0] or 0
    return texts.repartition(-(-length // TEXT_IN_A_TASK)) if length > TEXT_IN_A_TASK else texts


def job_alert_training_rows(landing: DataFrame, labels_from=LABELS_FROM) -> DataFrame:
    """Landed rows whose labels follow the current rules (posted on or after
    ``labels_from``), labelled 1.0 for a job alert."""
    ts = parse_instant(F.col("created_at"))
    label = F.lower(F.regexp_replace("tweet_type", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")) == F.lit("job alert")
    return landing.where(F.col("tweet_text").isNotNull() & (ts >= parse_instant(F.lit(labels_from)))).select(
        "tweet_text", label.cast("double").alias("label")
    )


def train_job_alert_classifier(training: DataFrame) -> PipelineModel:
    lr = LogisticRegression(maxIter=30, regParam=1e-4, elasticNetParam=0.0)
    return Pipeline(stages=[*_text_features(), lr]).fit(_chars(in_even_parts(training)))


def score_job_alerts(model: PipelineModel, records: DataFrame) -> DataFrame:
    """``score`` is the model's job-alert probability; ``is_job_alert`` is
    score >= 0.5."""
    scored = model.transform(_chars(records.where(F.col("tweet_text").isNotNull())))
    score = vector_to_array("probability")[1]
    return scored.select("line_id", "position", "tweet_id", score.alias("score"), (score >= 0.5).alias("is_job_alert"))


def topic_clusters(posts: DataFrame, k=8, seed=7, top_terms=8) -> DataFrame:
    """K-means topics over TF-IDF of post words; per topic its size, job-alert
    share, likes and most frequent terms. Without texts there are no topics."""
    ensure_checkpoint_dir(posts.sparkSession)
    text = posts.where(F.col("tweet_text").isNotNull()).select("tweet_text", "tweet_type", "like_count")
    words = [
        RegexTokenizer(inputCol="tweet_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}_#@]+", toLowercase=True),
        StopWordsRemover(inputCol="_tokens", outputCol="_words"),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 16),
    ]
    # Both models and both reports read the words, which take longest to find.
    text = Pipeline(stages=words).fit(text).transform(text).drop("tweet_text", "_tokens").checkpoint()
    if text.isEmpty():
        return posts.sparkSession.createDataFrame([], TOPICS)
    stages = [
        IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=2),
        Normalizer(inputCol="_tfidf", outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic", maxIter=30),
    ]
    assigned = Pipeline(stages=stages).fit(text).transform(text)
    assigned = assigned.select("topic", "_words", "tweet_type", "like_count")
    summary = assigned.groupBy("topic").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg((F.lower("tweet_type") == F.lit("job alert")).cast("double")).alias("job_alert_share"),
        F.sum(F.coalesce("like_count", F.lit(0))).alias("likes"),
        F.avg("like_count").alias("avg_likes"),
    )
    terms = (
        assigned.select("topic", F.explode(F.array_distinct("_words")).alias("term"))
        .where(F.col("term").rlike("..|[^ -~]"))
        .groupBy("topic", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("topic").orderBy(F.col("n").desc(), "term")
    top = (
        terms.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= top_terms)
        .groupBy("topic")
        .agg(F.array_sort(F.collect_list(F.struct("_r", "term"))).alias("_t"))
        .select("topic", F.transform("_t", lambda x: x["term"]).alias("top_terms"))
    )
    return summary.join(top, "topic", "left").select(
        F.col("topic").cast("int"), "posts", "job_alert_share", "likes", "avg_likes", "top_terms"
    )
