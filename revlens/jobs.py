"""Ready-to-run jobs over a folder of project tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``<name>.parquet`` each) and returns a DataFrame. Jobs that
persist a stage or a warehouse table write below the session's shared folder
(``spark.checkpoint.dir``), replacing their previous output. Jobs that load
the warehouse start from the stored bank and review tables of ``data_dir``, read in
place, or from the lasting warehouse below ``warehouse_root`` if that is given.
Jobs that classify text take a ``scorer`` or a model's path; without one, they use a
classifier that learned from the stars of the reviews at hand. It is trained once and
kept by version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import labels
from revlens.functions.parsing import parse_stars, utc_day
from revlens.functions.text import normalize_text as normalize_text_col
from revlens.operators import (
    cleaning,
    complaints,
    insights,
    landing,
    metrics,
    periods,
    phrases,
    releases,
    reliability,
    report,
    requests,
    roadmap,
    sketches,
    star_classifier,
    tfidf,
    topics,
    warehouse,
)
from revlens.operators.lexicon import Lexicon, lexicon_sentiment as lexicon_scores
from revlens.operators.model import Scorer, model_sentiment as model_scores
from revlens.operators.model_store import ModelStore, load_scorer, score_reviews
from revlens.operators.sentiment import LEXICON, MODEL, add_sentiment as add_sentiment_columns
from revlens.operators.themes import DEFAULT_THEME, Taxonomy, assign_theme as theme_column
from revlens.plans import stages
from revlens.plans.incremental import IncrementalLoader
from revlens.session import fresh_dir, job_dir
from revlens.sources import payloads, stage_csv
from revlens.sources.snapshots import Snapshots
from revlens.sources.tables import BANK_DIM, REVIEW_FACTS, SCHEMAS, Tables, table_path, written

TOP_KEYWORDS = 20
BANK_KEYWORDS = 15
SEGMENT_THEMES = 3
# Reviews from this day on are new to the stored sentiment model.
MODEL_CUTOFF = "2024-01-01"
# Pretrained text classifiers read at most this many characters of a review.
MODEL_CHARS = 512
# Landed payloads that have piled up are loaded in this many periods.
CATCH_UP_LOADS = 3


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _stop_words(t: Tables) -> list[str]:
    return tfidf.load_stop_words(t.stop_words)


def _scorer(given: Scorer | str | None, reviews: DataFrame, text_col: str) -> Scorer:
    """The given model or that at the given path; else the stored one that learned from the stars of ``reviews``."""
    if given is None:
        given = _models(reviews.sparkSession).trained_on(reviews, text_col, "rating").path
    return load_scorer(given) if isinstance(given, str) else given


def _models(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, job_dir(spark, "models", "versions"))


# -- warehouse checks ---------------------------------------------------------

def reviews_per_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored review count per warehouse bank, 0 for banks without reviews."""
    t = _t(spark, data_dir)
    return warehouse.reviews_per_bank(t.review_facts, t.bank_dim)


def avg_rating_per_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stored rating per warehouse bank to three decimals."""
    t = _t(spark, data_dir)
    return warehouse.avg_rating_per_bank(t.review_facts, t.bank_dim)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each declared warehouse constraint."""
    t = _t(spark, data_dir)
    return warehouse.constraint_violations(t.review_facts, t.bank_dim)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six missing-value counts over the stored review table."""
    return warehouse.null_audit(_t(spark, data_dir).review_facts)


def volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored volume against the load, total and per-bank targets."""
    t = _t(spark, data_dir)
    return warehouse.volume_check(t.review_facts, t.bank_dim)


def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-load integrity report."""
    t = _t(spark, data_dir)
    return warehouse.verify_warehouse(t.review_facts, t.bank_dim)


def _warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> warehouse.Warehouse:
    """The warehouse below ``root`` (default: a new one), created over the stored tables if it has none."""
    wh = warehouse.Warehouse(spark, root or fresh_dir(spark, "warehouse"))
    wh.ensure_tables(banks=table_path(data_dir, BANK_DIM), reviews=table_path(data_dir, REVIEW_FACTS))
    return wh


def warehouse_tables(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Declared columns of the bank and review tables after creating them if absent."""
    return _warehouse(spark, data_dir, warehouse_root).columns()


def cascade_delete(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Retire bank 999: the review table without its reviews."""
    wh = _warehouse(spark, data_dir, warehouse_root)
    banks, reviews = warehouse.cascade_delete(wh.read("reviews"), wh.read("banks"))
    wh.replace(banks=banks, reviews=reviews)
    return wh.read("reviews")


def bank_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank dimension rows built from the app registry."""
    return warehouse.bank_dimension(_t(spark, data_dir).bank_apps)


def upsert_dimension(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """The stored bank dimension after upserting the registry's banks."""
    wh = _warehouse(spark, data_dir, warehouse_root)
    incoming = warehouse.bank_dimension(_t(spark, data_dir).bank_apps)
    wh.replace(banks=warehouse.upsert_dimension(wh.read("banks"), incoming))
    return wh.read("banks")


def resolve_bank_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each analysed review with its warehouse bank id."""
    t = _t(spark, data_dir)
    return warehouse.resolve_bank_id(t.scored_reviews.select("review_id", "bank"), t.bank_apps).select(
        "review_id", "bank", "bank_id"
    )


def unknown_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bank labels the registry does not know."""
    t = _t(spark, data_dir)
    return warehouse.unknown_banks(t.raw_reviews, t.bank_apps)


def conform_for_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysed reviews shaped into warehouse rows."""
    t = _t(spark, data_dir)
    return warehouse.conform_for_load(t.scored_reviews, t.bank_apps)


def replace_reviews(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace the review table with conformed rows; report the rows written."""
    t = _t(spark, data_dir)
    wh = _warehouse(spark, data_dir, warehouse_root)
    wh.replace(reviews=warehouse.conform_for_load(t.scored_reviews, t.bank_apps))
    return wh.read("reviews").agg(F.count(F.lit(1)).alias("rows_written"))


def load_warehouse(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load the analysed stage into the warehouse and return the review table after the load."""
    t = _t(spark, data_dir)
    wh = _warehouse(spark, data_dir, warehouse_root)
    result = wh.load(t.scored_reviews, t.bank_apps)
    stages.report(job_dir(spark, "reports", "load"), verification=result.verification)
    return wh.read("reviews")


def load_clean_reviews(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None, clean: DataFrame | None = None
) -> DataFrame:
    """Load reviews that are cleaned but not analysed, and return the review table after the load.

    They come from ``clean``, a stage that :func:`clean_reviews` returned, or else from all landed payloads.
    """
    t = _t(spark, data_dir)
    if clean is None:
        raw = stages.write_stage(payloads.union_feeds(t.store_payloads, t.bank_apps), job_dir(spark, "clean_load", "raw"))
        clean = stages.run_cleaning(raw, job_dir(spark, "clean_load", "clean"))
    wh = _warehouse(spark, data_dir, warehouse_root)
    result = wh.load(warehouse.number_clean_reviews(clean), t.bank_apps)
    stages.report(job_dir(spark, "reports", "clean_load"), verification=result.verification)
    return wh.read("reviews")


# -- raw stage and cleaning ---------------------------------------------------

def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw stage, write the clean stage and report the cleaning counters."""
    raw = _t(spark, data_dir).raw_reviews
    return stages.run_cleaning(raw, job_dir(spark, "stages", "clean"))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with usable text and a rating."""
    return cleaning.drop_missing(_t(spark, data_dir).raw_reviews)


def validate_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a valid rating, as whole stars."""
    raw = _t(spark, data_dir).raw_reviews
    return raw.select("ingest_seq", parse_stars("rating").alias("rating")).filter(F.col("rating").isNotNull())


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """First raw row per store id across banks; id-less rows kept."""
    raw = _t(spark, data_dir).raw_reviews.select("ingest_seq", "review_id")
    return cleaning.dedup_by_id(raw)


def dedup_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """First raw row per (text key, bank); rows without text kept."""
    raw = _t(spark, data_dir).raw_reviews.select("ingest_seq", "review", "bank")
    return cleaning.dedup_by_text(raw).select("ingest_seq", "review")


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC day of every raw date string."""
    raw = _t(spark, data_dir).raw_reviews
    return raw.select("ingest_seq", "date", utc_day("date").alias("day"))


def default_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sources with NULL replaced by the store label."""
    raw = _t(spark, data_dir).raw_reviews.select("ingest_seq", "source")
    return cleaning.default_source(raw)


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of one cleaning run."""
    return cleaning.cleaning_stats(_t(spark, data_dir).raw_reviews)


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the cleaning run drops, written to a quarantine folder beside the clean stage."""
    raw = _t(spark, data_dir).raw_reviews
    return stages.write_stage(cleaning.cleaning_rejects(raw), job_dir(spark, "stages", "clean_rejects"))


def assign_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1-based ids of the cleaned reviews in landing order."""
    clean = cleaning.clean_reviews(_t(spark, data_dir).raw_reviews)
    return cleaning.assign_review_ids(clean.select("ingest_seq")).select("ingest_seq", "review_id")


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews per bank label and in total."""
    return metrics.review_counts(_t(spark, data_dir).raw_reviews)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw stage as headered CSV and read it back."""
    raw = _t(spark, data_dir).raw_reviews
    path = fresh_dir(spark, "stages", "raw_csv")
    stage_csv.write_stage_csv(raw, path)
    return stage_csv.read_stage_csv(spark, path, SCHEMAS["raw_reviews"])


def unhappy_theme_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top themes of each bank's one- and two-star cleaned reviews."""
    t = _t(spark, data_dir)
    clean = cleaning.clean_reviews(t.raw_reviews)
    themed = theme_column(clean, Taxonomy.from_table(t.theme_keywords), "review", "theme")
    return insights.unhappy_theme_shares(themed)


def analyze_reviews_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis job with the lexicon backend; writes the analysed stage."""
    t = _t(spark, data_dir)
    clean = cleaning.clean_reviews(t.raw_reviews)
    return stages.run_analysis(
        clean,
        Taxonomy.from_table(t.theme_keywords),
        Lexicon.from_table(t.sentiment_lexicon),
        job_dir(spark, "stages", "analysed_lexicon"),
        backend=LEXICON,
    )


def analyze_reviews(spark: SparkSession, data_dir: str, scorer: Scorer | str | None = None) -> DataFrame:
    """The analysis job with the classifier backend; writes the analysed stage."""
    t = _t(spark, data_dir)
    clean = stages.run_cleaning(t.raw_reviews, job_dir(spark, "stages", "clean"))
    return stages.run_analysis(
        clean,
        Taxonomy.from_table(t.theme_keywords),
        Lexicon.from_table(t.sentiment_lexicon),
        job_dir(spark, "stages", "analysed"),
        backend=MODEL,
        scorer=_scorer(scorer, clean, "review"),
    )


# -- store payloads -------------------------------------------------------------

def ingest_store_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw stage from landed payloads; writes it and reports rows per bank."""
    t = _t(spark, data_dir)
    return stages.run_ingest(spark, t.store_payloads, t.bank_apps, job_dir(spark, "stages", "raw"))


def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload row mapped to a raw row."""
    t = _t(spark, data_dir)
    return payloads.ingest_payloads(t.store_payloads, t.bank_apps)


def ingest_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package, the entries a quota-bounded fetch keeps."""
    return payloads.ingest_quota(_t(spark, data_dir).store_payloads)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All entries of all apps as one ordered raw table."""
    t = _t(spark, data_dir)
    return payloads.union_feeds(t.store_payloads, t.bank_apps)


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each app's most-relevant feed repeats its newest feed."""
    t = _t(spark, data_dir)
    return payloads.feed_overlap(t.store_payloads, t.bank_apps)


def version_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app release: volume, mean stars and negative share against the previous release."""
    t = _t(spark, data_dir)
    return releases.version_regressions(t.store_payloads, t.bank_apps)


def late_landing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and landing week, the share of payload rows that landed weeks late."""
    return landing.late_landing_share(_t(spark, data_dir).store_payload_history)


def complaint_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per app, theme and week against their usual number.

    Also writes the complaints of every surge, with their texts, as the table ``alerts``.
    """
    t = _t(spark, data_dir)
    reports = written(complaints.dated_reports(t.store_payload_history, Taxonomy.from_table(t.theme_keywords)), "reports")
    tables = Snapshots(spark, job_dir(spark, "reports", "complaint_surges"))
    tables.publish(weeks=complaints.complaint_surges(reports))
    tables.publish(alerts=complaints.surge_alerts(tables.read("weeks"), reports))
    return tables.read("weeks")


def complaint_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and theme, how many unhappy reviewers later raise their stars, and how soon."""
    t = _t(spark, data_dir)
    return complaints.complaint_recovery(t.store_payload_history, Taxonomy.from_table(t.theme_keywords))


# -- analysed reviews: summaries ---------------------------------------------------

def cross_bank_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One comparison row per bank."""
    return metrics.cross_bank_summary(_t(spark, data_dir).scored_reviews)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of ratings per bank."""
    return metrics.rating_distribution(_t(spark, data_dir).scored_reviews)


def monthly_negative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of negative reviews per bank and month."""
    return metrics.monthly_negative_share(_t(spark, data_dir).scored_reviews)


def monthly_bank_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly scorecard per bank."""
    return metrics.monthly_bank_kpis(_t(spark, data_dir).scored_reviews)


def sentiment_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bank sentiment summary."""
    return metrics.sentiment_by_bank(_t(spark, data_dir).scored_reviews)


def sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank and rating sentiment summary."""
    return metrics.sentiment_by_rating(_t(spark, data_dir).scored_reviews)


def sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank by label row percentages."""
    return metrics.sentiment_mix(_t(spark, data_dir).scored_reviews)


def top_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight most frequent stored themes per bank."""
    return metrics.top_themes(_t(spark, data_dir).scored_reviews)


def theme_sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per bank, stored theme and label."""
    return metrics.theme_sentiment_crosstab(_t(spark, data_dir).scored_reviews)


def keyword_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per bank mentioning slow, loading or transfer."""
    return metrics.keyword_mentions(_t(spark, data_dir).scored_reviews)


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, rating quartiles and different texts per bank and calendar period, from daily summaries.

    The summaries are stored for :func:`revlens.operators.periods.date_range` and
    :func:`revlens.operators.periods.add_reviews`.
    """
    store = Snapshots(spark, job_dir(spark, "summaries", "days"))
    periods.store_summaries(store, _t(spark, data_dir).scored_reviews)
    return periods.calendar_periods(store.read("days"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating quartiles per bank."""
    return sketches.approx_rating_quantiles(_t(spark, data_dir).scored_reviews)


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct review texts per bank."""
    return sketches.approx_distinct_texts(_t(spark, data_dir).scored_reviews)


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bank's frequent review words."""
    t = _t(spark, data_dir)
    return sketches.frequent_terms(t.scored_reviews, _stop_words(t))


# -- sentiment -----------------------------------------------------------------

def rating_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of every stored rating."""
    df = _t(spark, data_dir).scored_reviews
    return df.select("review_id", "rating", labels.rating_sentiment("rating").alias("label"))


def compound_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and confidence of every stored compound."""
    df = _t(spark, data_dir).scored_reviews.select("review_id", F.col("vader_compound").alias("compound"))
    return df.select(
        "review_id", "compound", labels.compound_label("compound").alias("label"), labels.compound_score("compound").alias("score")
    )


def classifier_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way sentiment of raw classifier output."""
    df = _t(spark, data_dir).classifier_scores
    return df.select("review_id", "label", "score", labels.classifier_sentiment("label", "score").alias("sentiment"))


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon compound, label and confidence of every review text."""
    t = _t(spark, data_dir)
    scored = lexicon_scores(t.scored_reviews.select("review_id", "review_text"), Lexicon.from_table(t.sentiment_lexicon), "review_text")
    return scored.select("review_id", "compound", "label", "score")


def model_sentiment(spark: SparkSession, data_dir: str, scorer: Scorer | str | None = None) -> DataFrame:
    """Classifier sentiment of the first 512 characters of every review text."""
    reviews = _t(spark, data_dir).scored_reviews
    scorer = _scorer(scorer, reviews, "review_text")
    scored = model_scores(reviews.select("review_id", "review_text"), scorer, "review_text", MODEL_CHARS)
    return scored.select("review_id", "model_label", "model_score", "label", "score")


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every review from a classifier trained on other reviews' stars.

    Also saves a classifier trained on all of them below ``models/stars`` in the
    shared folder, for :func:`revlens.operators.star_classifier.load`, and reports the
    held-out accuracy beside the share of the commoner star label.
    """
    reviews = _t(spark, data_dir).scored_reviews
    judged = star_classifier.held_out_sentiment(reviews, "review_id", "review_text", "rating")
    judged = stages.write_stage(judged, job_dir(spark, "stages", "star_sentiment"))
    stages.report(job_dir(spark, "stages", "star_sentiment"), accuracy=star_classifier.accuracy(judged))
    star_classifier.fit(reviews, "review_text", "rating").write().overwrite().save(job_dir(spark, "models", "stars"))
    return judged.select("review_id", "label", "score")


def score_new_reviews(
    spark: SparkSession, data_dir: str, scorer: Scorer | str | None = None, cutoff: str = MODEL_CUTOFF
) -> DataFrame:
    """Sentiment of the reviews written from ``cutoff`` on, by a model that learned from earlier ones.

    The first run trains the model and stores it; later runs only load it. A path given
    as ``scorer`` names another stored or exported model. Every row names its model.
    """
    reviews = _t(spark, data_dir).scored_reviews
    day = F.lit(cutoff).cast("date")
    version = scorer if isinstance(scorer, str) else getattr(scorer, "__name__", "custom")
    if scorer is None:
        version, scorer = _models(spark).trained_on(reviews.where(F.col("date") < day), "review_text", "rating")
    arrived = reviews.where(F.col("date") >= day).select("review_id", "review_text")
    scored = score_reviews(arrived, _scorer(scorer, arrived, "review_text"), version)
    sentiment = labels.classifier_sentiment("label", "score").alias("sentiment")
    return scored.select("review_id", "label", "score", sentiment, "model_version")


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often classifier and lexicon agree, per model version and bank."""
    t = _t(spark, data_dir)
    return reliability.model_agreement(t.classifier_scores, t.scored_reviews)


def language_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often stored labels agree with the stars, per bank and script."""
    return reliability.language_reliability(_t(spark, data_dir).scored_reviews)


def add_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment with the rating fallback for blank text."""
    t = _t(spark, data_dir)
    df = t.scored_reviews.select("review_id", "review_text", "rating")
    out = add_sentiment_columns(df, Lexicon.from_table(t.sentiment_lexicon), "review_text", "rating", LEXICON)
    return out.select("review_id", "sentiment_label", "sentiment_score", "vader_compound")


# -- text, keywords, themes ------------------------------------------------------

def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised text of every review."""
    df = _t(spark, data_dir).scored_reviews
    return df.select("review_id", normalize_text_col("review_text").alias("normalized"))


def assign_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based theme of every review text."""
    t = _t(spark, data_dir)
    df = t.scored_reviews.select("review_id", "review_text")
    return theme_column(df, Taxonomy.from_table(t.theme_keywords), "review_text", "theme").select("review_id", "theme")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bank TF-IDF weights of every kept term in every review."""
    t = _t(spark, data_dir)
    return tfidf.tfidf_weights(t.scored_reviews, ["bank"], "review_id", "review_text", _stop_words(t))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best TF-IDF keywords of the whole corpus."""
    t = _t(spark, data_dir)
    corpus = t.scored_reviews.withColumn("_corpus", F.lit(0))
    top = tfidf.group_keywords(corpus, ["_corpus"], "review_id", "review_text", _stop_words(t), TOP_KEYWORDS)
    return top.select("rank", "term", "score")


def keywords_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 best TF-IDF keywords of each bank."""
    t = _t(spark, data_dir)
    return tfidf.group_keywords(t.scored_reviews, ["bank"], "review_id", "review_text", _stop_words(t), BANK_KEYWORDS)


def segment_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best TF-IDF keywords of each bank's positive and negative reviews."""
    t = _t(spark, data_dir)
    return insights.segment_keywords(t.scored_reviews, _stop_words(t)).select("bank", "segment", "rank", "term", "score")


def theme_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank: size, top keywords and recomputed theme counts."""
    t = _t(spark, data_dir)
    df = t.scored_reviews
    keywords = tfidf.group_keywords(df, ["bank"], "review_id", "review_text", _stop_words(t), BANK_KEYWORDS)
    kw = keywords.groupBy("bank").agg(F.array_sort(F.collect_list(F.struct("rank", "term", "score"))).alias("_k"))
    kw = kw.select("bank", F.transform("_k", lambda x: F.struct(x["term"].alias("term"), x["score"].alias("score"))).alias("top_keywords"))
    themed = theme_column(df.select("bank", "review_text"), Taxonomy.from_table(t.theme_keywords), "review_text", "theme")
    themed = themed.withColumn("theme", F.coalesce(F.col("theme"), F.lit(DEFAULT_THEME)))
    per_theme = themed.groupBy("bank", "theme").agg(F.count(F.lit(1)).alias("_n"))
    dist = per_theme.groupBy("bank").agg(
        F.sum("_n").alias("review_count"),
        F.map_from_entries(F.collect_list(F.struct("theme", "_n"))).alias("theme_distribution"),
    )
    empty = F.array().cast("array<struct<term:string,score:double>>")
    return dist.join(kw, "bank", "left").select(
        "bank",
        F.col("review_count").cast("bigint"),
        F.coalesce(F.col("top_keywords"), empty).alias("top_keywords"),
        "theme_distribution",
    )


def discover_topics(spark: SparkSession, data_dir: str, n_topics: int = topics.TOPICS) -> DataFrame:
    """The topic of every review that the theme taxonomy leaves under the default theme.

    Also writes each topic's leading terms and number of reviews, to refine the taxonomy with.
    """
    t = _t(spark, data_dir)
    general = t.scored_reviews.where(F.col("identified_theme") == DEFAULT_THEME)
    words = stages.write_stage(topics.text_words(general, "review_id", "review_text", _stop_words(t)), job_dir(spark, "topics", "words"))
    assigned = stages.write_stage(topics.assign_topics(words, topics.fit(words, n_topics)), job_dir(spark, "topics", "reviews"))
    stages.report(job_dir(spark, "reports", "topics"), topics=topics.leading_terms(assigned))
    return assigned.select("review_id", "topic")


# -- insights ------------------------------------------------------------------

def segment_theme_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three themes of each bank's pain segment."""
    df = _t(spark, data_dir).scored_reviews
    return insights.theme_shares(df, SEGMENT_THEMES, kinds=(insights.PAIN,)).drop("kind")


def drivers_and_pains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top two drivers and pains per bank."""
    t = _t(spark, data_dir)
    return insights.drivers_and_pains(t.scored_reviews, _stop_words(t))


def bank_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One insight record per bank."""
    t = _t(spark, data_dir)
    return insights.bank_insights(t.scored_reviews, _stop_words(t))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation sentences per bank."""
    t = _t(spark, data_dir)
    return insights.recommendations(t.scored_reviews, _stop_words(t))


def requests_and_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of every theme keyword per bank, with how unhappy those reviews are."""
    t = _t(spark, data_dir)
    return requests.requests_and_complaints(t.scored_reviews, Taxonomy.from_table(t.theme_keywords))


def theme_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank and theme, the phrases that set the theme's reviews apart."""
    t = _t(spark, data_dir)
    return phrases.theme_phrases(t.scored_reviews, Taxonomy.from_table(t.theme_keywords))


def roadmap_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank, how many stars each theme costs, and what mending it would gain."""
    t = _t(spark, data_dir)
    return roadmap.roadmap_priorities(t.scored_reviews, Taxonomy.from_table(t.theme_keywords))


def insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report's tables (charts, comparison, insights, recommendations) and return the chart numbers."""
    t = _t(spark, data_dir)
    df, stop_words = t.scored_reviews, _stop_words(t)
    keywords = written(insights.segment_keywords(df, stop_words), "segment_keywords")
    tables = Snapshots(spark, job_dir(spark, "reports", "insights"))
    tables.publish(
        charts=report.chart_numbers(df, stop_words),
        cross_bank_summary=metrics.cross_bank_summary(df),
        bank_insights=insights.bank_insights(df, stop_words, keywords),
        recommendations=insights.recommendations(df, stop_words, keywords),
    )
    return tables.read("charts")


# -- whole chain -----------------------------------------------------------------

def full_refresh(
    spark: SparkSession, data_dir: str, scorer: Scorer | str | None = None, warehouse_root: str | None = None
) -> DataFrame:
    """Payloads to warehouse: ingest, clean, classify, theme, load and verify."""
    t = _t(spark, data_dir)
    raw = stages.run_ingest(spark, t.store_payloads, t.bank_apps, job_dir(spark, "refresh", "raw"), target=None)
    clean = stages.run_cleaning(raw, job_dir(spark, "refresh", "clean"))
    analysed = stages.run_analysis(
        clean,
        Taxonomy.from_table(t.theme_keywords),
        Lexicon.from_table(t.sentiment_lexicon),
        job_dir(spark, "refresh", "analysed"),
        backend=MODEL,
        scorer=_scorer(scorer, clean, "review"),
    )
    wh = _warehouse(spark, data_dir, warehouse_root)
    return wh.load(analysed, t.bank_apps).verification


def incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None, loads: int = CATCH_UP_LOADS
) -> DataFrame:
    """Load the payloads that landed since the last run into the warehouse, and return its review table.

    What has piled up is taken in ``loads`` periods of equal length, each a load of its own.
    """
    t = _t(spark, data_dir)
    wh = warehouse.Warehouse(spark, warehouse_root or fresh_dir(spark, "warehouse"))
    wh.ensure_tables(banks=table_path(data_dir, BANK_DIM))
    loader = IncrementalLoader(wh, t.bank_apps, Taxonomy.from_table(t.theme_keywords), Lexicon.from_table(t.sentiment_lexicon))
    payload_rows = t.store_payload_history
    landed = F.unix_micros("fetched_at")
    first, last = payload_rows.agg(F.min(landed), F.max(landed)).first()
    _, since = loader.progress()
    start = first if since is None else since
    for i in range(1, loads + 1 if last is not None else 1):
        checks = loader.load(payload_rows, until=start + (last - start) * i // loads)
        stages.report(job_dir(spark, "reports", "incremental_refresh"), verification=checks)
    return wh.read("reviews")
