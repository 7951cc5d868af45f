"""Choosing tickets for people to label: new texts, those the classifier is least sure of first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickettide.functions import text as tx


def new_texts(tickets: DataFrame, known: DataFrame) -> DataFrame:
    """One ticket for each text that ``known`` lacks: ``id``, ``title``, ``description`` and ``tickets``, how many have it.

    Texts are compared without regard to case and white space. The ticket with the smallest id
    stands for its text; blank texts are left out.
    """
    row = F.struct(F.isnull("id").alias("unnumbered"), "id", "title", "description")
    texts = (tickets.select(tx.normalized_text().alias("text"), row.alias("row")).where("text <> ''")
             .groupBy("text").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("tickets")))
    seen = known.select(tx.normalized_text().alias("text")).distinct()
    return texts.join(seen, "text", "left_anti").select("row.id", "row.title", "row.description", "tickets")


def least_certain(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of each predicted category with the least confidence, ties by id."""
    order = Window.partitionBy("predicted_category").orderBy("confidence", "id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("predicted_category", "rank", "id", "title", "description", "confidence", "tickets"))
