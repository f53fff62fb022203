"""Vendors and products that texts mention, by the names that CVE records give them."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.cve import AFFECTED_PATH
from quarry.sources.sinks import written


def name_words(text: Column) -> Column:
    """Runs of letters and ASCII digits, lower-cased; null has none."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[\\p{L}0-9]+"), F.lit(0)), F.lower)


def record_names(cve_json: DataFrame) -> DataFrame:
    """Different names of affected vendors and products in usable CVE records: kind, name (its words), n_words."""
    entries = F.try_variant_get(F.try_parse_json("body"), AFFECTED_PATH, "array<variant>")
    entries = cve_json.filter(F.col("http_status") == 200).select(F.explode(entries).alias("_entry"))

    def named(kind: str) -> Column:
        is_text = F.schema_of_variant(F.try_variant_get("_entry", f"$.{kind}", "variant")) == "STRING"
        return F.struct(F.lit(kind).alias("kind"), name_words(F.when(is_text, F.try_variant_get("_entry", f"$.{kind}", "string"))).alias("words"))

    names = entries.select(F.inline(F.array(named("vendor"), named("product")))).filter(F.size("words") > 0)
    return names.select("kind", F.array_join("words", " ").alias("name"), F.size("words").alias("n_words")).distinct()


def mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """How often the texts (page_id, text) of each page mention each name: page_id, kind, name, n_mentions.

    A mention is a place where all words of the name follow each other in one text. Texts are cut into all runs of
    words as long as a name, so that one join finds every place, whatever the number of names. Repeated texts count again.
    """
    names = written(names, "entity_names")
    lengths = [r["n_words"] for r in names.select("n_words").distinct().collect()]
    words = texts.select("page_id", name_words(F.col("text")).alias("words"), F.explode(F.array(*map(F.lit, lengths or [1]))).alias("n"))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("n") + 1)
    runs = F.transform(starts, lambda i: F.array_join(F.slice("words", i, F.col("n")), " "))
    places = words.filter(F.size("words") >= F.col("n")).select("page_id", F.explode(runs).alias("name"))
    return places.join(names, "name").groupBy("page_id", "kind", "name").agg(F.count(F.lit(1)).alias("n_mentions"))
