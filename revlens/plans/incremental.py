"""The warehouse kept current from newly landed payloads alone.

Beside the bank and review tables, the warehouse then holds ``review_versions``, the
current version of every store review with its number, sentiment and theme, and
``progress``, which says up to when payloads were read. A load changes all four
tables in one step. So a load that fails or is stopped has read nothing, and of two
loads at once the second fails with :class:`~revlens.sources.snapshots.Conflict`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.parsing import sql_utc_instant
from revlens.functions.text import is_blank, sql_is_blank, sql_strip, strip_ws, text_key
from revlens.operators.lexicon import Lexicon, lexicon_sentiment
from revlens.operators.ordering import dense_sequence
from revlens.operators.revisions import version
from revlens.operators.themes import Taxonomy, assign_theme, theme_sql
from revlens.operators.warehouse import DEFAULT_SOURCE, Warehouse, bank_dimension, upsert_dimension, verify_warehouse
from revlens.sources.payloads import feed_rank, store_id
from revlens.sources.tables import written

VERSIONS = "review_versions"
PROGRESS = "progress"
KEYS = ["package_id", "entry"]
VERSIONS_SCHEMA = (
    "package_id string, entry string, review_id bigint, "
    "place struct<written_at: timestamp, fetched_at: timestamp, feed: int, position: bigint>, "
    "review_text string, text_digest string, rating int, sentiment_label string, sentiment_score double, identified_theme string"
)
PROGRESS_SCHEMA = "last_id bigint, landed_until bigint"


def arrived_versions(landed: DataFrame) -> DataFrame:
    """The newest version of each review among the landed rows, and where its first row stands in landing order.

    Rows without a store id are reviews of their own, known by feed and position.
    """
    entry = F.coalesce(F.concat(F.lit("id:"), store_id()), F.concat_ws(":", F.lit("row"), "feed", "position"))
    rows = landed.select(
        "package_id", entry.alias("entry"), version().alias("_v"), F.struct("fetched_at", feed_rank().alias("feed"), "position").alias("_row")
    )
    newest = rows.groupBy(*KEYS).agg(F.max("_v").alias("_v"), F.min("_row").alias("_first"))
    text = F.col("_v.review")
    return newest.select(
        *KEYS,
        F.struct("_v.written_at", "_v.fetched_at", "_v.feed", "_v.position").alias("place"),
        strip_ws(text).alias("review_text"),
        F.when(~is_blank(text), F.sha2(text_key(text), 256)).alias("text_digest"),
        "_v.rating",
        F.col("_first.fetched_at").alias("_landed"), F.col("_first.feed").alias("_feed"), F.col("_first.position").alias("_position"),
    )


def review_table(versions: DataFrame, apps: DataFrame) -> DataFrame:
    """The warehouse's reviews among all current versions.

    Reviews of unknown apps, without text or with a rating outside 1 to 5 are left out; then all
    but the lowest number per bank and text; then those whose time is unknown. Texts are compared by digest.
    """
    banks = apps.select("package_id", F.col("registry_order").alias("bank_id"))
    usable = versions.where(F.col("text_digest").isNotNull() & F.col("rating").between(1, 5)).join(banks, "package_id")
    firsts = usable.groupBy("bank_id", "text_digest").agg(F.min("review_id").alias("review_id")).select("review_id")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("place.written_at") / F.lit(86400)).cast("int"))
    return usable.join(firsts, "review_id", "left_semi").where("place.written_at IS NOT NULL").select(
        "review_id", "bank_id", "review_text", "rating", day.alias("review_date"),
        "sentiment_label", "sentiment_score", "identified_theme", F.lit(DEFAULT_SOURCE).alias("source"),
    )


@dataclass
class IncrementalLoader:
    """Loads landed payloads into ``warehouse``, each row once.

    Payloads must land in the order of ``fetched_at``, equal times together. Review
    numbers follow the first row of each review and never change, and the tables
    don't depend on how the payloads are divided into loads.
    """

    warehouse: Warehouse
    apps: DataFrame
    taxonomy: Taxonomy
    lexicon: Lexicon

    def _table(self, name: str, schema: str) -> DataFrame:
        try:
            return self.warehouse.snapshots.read(name, schema)
        except KeyError:  # before the first load
            return self.warehouse.spark.createDataFrame([], schema)

    def progress(self) -> tuple[int, int | None]:
        """The highest review number, and up to when payloads were read (microseconds since 1970)."""
        row = self._table(PROGRESS, PROGRESS_SCHEMA).first()
        return (row.last_id, row.landed_until) if row else (0, None)

    def load(self, payloads: DataFrame, until: int | None = None) -> DataFrame:
        """Take in what landed since the last load, up to ``until``, and return the checks of the tables after it.

        Only new and revised reviews are scored. Folders of earlier loads by this object
        that no recent version of the tables needs are removed.
        """
        banks = upsert_dimension(self.warehouse.read("banks"), bank_dimension(self.apps))
        last_id, since = self.progress()
        landed = payloads if since is None else payloads.where(F.col("fetched_at") > F.timestamp_micros(F.lit(since)))
        landed = landed if until is None else landed.where(F.col("fetched_at") <= F.timestamp_micros(F.lit(until)))
        latest = landed.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
        if latest is not None:
            store = self.warehouse.snapshots
            versions = store.stage(VERSIONS, self._merge(landed, last_id))
            highest = versions.agg(F.max("review_id").alias("last_id"), F.lit(latest).alias("landed_until"))
            store.stage(PROGRESS, highest)
            self.warehouse.replace(banks=banks, reviews=review_table(versions, self.apps))
            store.remove_expired()
        return verify_warehouse(self.warehouse.read("reviews"), self.warehouse.read("banks"))

    def _merge(self, landed: DataFrame, last_id: int) -> DataFrame:
        """All current versions once the landed rows are taken in."""
        before = self._table(VERSIONS, VERSIONS_SCHEMA)
        arrived = written(arrived_versions(landed), "arrived")
        known = before.select(*KEYS, "review_id", F.col("place").alias("_known")).join(arrived.select(*KEYS), KEYS, "left_semi")
        matched = written(arrived.join(known, KEYS, "left"), "matched")
        new = dense_sequence(matched.where("review_id IS NULL").drop("review_id"), ["_landed", "package_id", "_feed", "_position"], "review_id")
        new = new.withColumn("review_id", F.col("review_id") + F.lit(last_id))
        changed = matched.where("review_id IS NOT NULL AND place > _known").unionByName(new)
        scored = assign_theme(lexicon_sentiment(changed, self.lexicon, "review_text"), self.taxonomy, "review_text", "identified_theme")
        scored = scored.withColumnsRenamed({"label": "sentiment_label", "score": "sentiment_score"}).select(*before.columns)
        revised = matched.where("place > _known").select(*KEYS)
        return before.join(revised, KEYS, "left_anti").unionByName(scored)


# -- reference SQL (DuckDB) ------------------------------------------------------
# The review table without its sentiment, from all payloads at once.

LOADED_REVIEWS_SQL = f"""
WITH v AS (SELECT *, COALESCE('id:' || COALESCE(NULLIF(reviewId, ''), NULLIF(review_id, '')), feed || position) AS entry,
                  {sql_utc_instant('"at"')} AS written,
                  CASE feed WHEN 'most_relevant' THEN 0 WHEN 'newest' THEN 1 ELSE 2 END AS feed_rank
           FROM store_payload_history),
f AS (SELECT DISTINCT ON (package_id, entry) package_id, entry, fetched_at, feed, position FROM v
      ORDER BY fetched_at, feed DESC, position),
n AS (SELECT package_id, entry, row_number() OVER (ORDER BY fetched_at, package_id, feed DESC, position) AS number FROM f),
c AS (SELECT DISTINCT ON (package_id, entry) * FROM v
      ORDER BY written DESC NULLS LAST, fetched_at DESC, feed_rank DESC, position DESC),
k AS (SELECT n.number, a.registry_order, {sql_strip('c.content')} AS text, c.score, c.written
      FROM c JOIN n USING (package_id, entry) JOIN bank_apps a USING (package_id)
      WHERE NOT {sql_is_blank('c.content')} AND c.score BETWEEN 1 AND 5
      QUALIFY row_number() OVER (PARTITION BY a.registry_order, lower({sql_strip('c.content')}) ORDER BY n.number) = 1),
t AS ({theme_sql('k', 'number', 'text')})
SELECT CAST(number AS BIGINT) AS review_id, registry_order AS bank_id, text AS review_text, CAST(score AS SMALLINT) AS rating,
       CAST(written AS DATE) AS review_date, theme AS identified_theme, 'Google Play' AS source
FROM k JOIN t ON t.id = k.number WHERE written IS NOT NULL
"""
