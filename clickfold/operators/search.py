"""Site-search reports: raw term ranking and normalised search demand."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from clickfold.functions.params import param
from clickfold.operators.common import PURCHASE_EVENTS, SESSION_KEY, flag, identified_sessions, named, top_k, with_session_id
from clickfold.operators.timelines import with_history

HOUR_MICROS = 3_600 * 1_000_000


def top_search_terms(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent ``search_term`` values of search-result events, exactly as typed."""
    per = (
        events.filter(named("view_search_results"))
        .select(param("search_term").alias("search_keyword"))
        .filter(F.col("search_keyword").isNotNull())
        .groupBy("search_keyword")
        .agg(F.count(F.lit(1)).alias("search_count"))
    )
    return top_k(per, "search_count", ["search_keyword"], k)


def normalise_term(text: str | None) -> str | None:
    """NFKC, full case folding, trimmed, inner white space collapsed; empty becomes None."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    out = " ".join(folded.split())
    return out or None


@pandas_udf(T.StringType())
def _normalise(values: pd.Series) -> pd.Series:
    return values.map(normalise_term)


def normalised(rows: DataFrame) -> DataFrame:
    """``raw, term`` for every distinct ``raw`` text that has a term."""
    return rows.select("raw").distinct().select("raw", _normalise("raw").alias("term")).filter(F.col("term").isNotNull())


def normalized_search_terms(events: DataFrame) -> DataFrame:
    """Searches, raw spellings and sessions per normalised search term.

    Spark has no NFKC or case-folding function, so normalisation runs in an
    Arrow-batched pandas UDF, but only over the distinct raw terms; searches,
    counted per raw text and session, are then joined to their term.
    """
    rows = (
        with_session_id(events.filter(named("view_search_results")))
        .select("user_pseudo_id", "session_id", param("search_term").alias("raw"))
        .filter(F.col("raw").isNotNull())
        .groupBy("raw", "user_pseudo_id", "session_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    terms = normalised(rows)
    session = F.when(
        F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull(),
        F.struct("user_pseudo_id", "session_id"),
    )
    return (
        rows.join(terms, "raw")
        .groupBy("term")
        .agg(
            F.sum("n").alias("searches"),
            F.count_distinct("raw").alias("raw_variants"),
            F.count_distinct(session).alias("sessions"),
        )
    )


def search_outcomes(events: DataFrame, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Per search term: how often a product view, cart add or purchase followed, and how often the session ended.

    What follows a search are the session's later rows up to the time of its
    next search. Each moment of a session belongs to the latest search before
    it, so rows are grouped by that search instead of joined with all searches.
    """
    rows = identified_sessions(events)
    time, searched = F.col("event_timestamp"), named("view_search_results")
    outcomes = {"viewed": ("view_item",), "carted": ("add_to_cart",), "purchased": PURCHASE_EVENTS}
    moments = rows.groupBy(*SESSION_KEY, "event_timestamp").agg(
        flag(searched).alias("searched"), *[flag(named(*names)).alias(name) for name, names in outcomes.items()]
    )
    placed = with_history(moments, SESSION_KEY, ["event_timestamp"], bucket_micros, {"search_ts": F.when(F.col("searched") == 1, time)})
    followed = placed.filter("search_ts is not null").groupBy(*SESSION_KEY, "search_ts").agg(*[F.max(name).alias(name) for name in outcomes])

    typed = rows.filter(searched).select(*SESSION_KEY, time.alias("search_ts"), param("search_term").alias("raw")).filter("raw is not null").distinct()
    searches = typed.join(normalised(typed), "raw").select(*SESSION_KEY, "search_ts", "term").distinct()
    return searches.join(followed, [*SESSION_KEY, "search_ts"], "left").groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"),
        *[F.count_if(F.col(name) == 1).alias(name) for name in outcomes],
        F.count_if(F.col("viewed").isNull()).alias("ended"),
    )
