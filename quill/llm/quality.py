"""Text quality from a document's own signs and from where it was found.

A classifier gives each document a chance of being good text.  Sites are then judged by what
they publish: a host's quality is the mean chance of its documents, drawn towards the global
mean, and a path's quality is drawn towards its host's.  A site with few documents so stays
near its parent, while a large one speaks for itself.  The document's odds are moved by how
far its path lies from the global mean.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm.fitting import fit_logistic, labelled_sample
from quill.llm.text import read_table, whole_text
from quill.session import checkpoint_dir

#: Labelled documents of each class that the classifier is fitted on.
SAMPLE = 3000
#: Documents that a parent's mean counts for in its children's.
PRIOR = 50.0


def signs(text: Column) -> dict[str, Column]:
    """Features of a text, each within a few units of zero, defined for empty texts too."""
    text = whole_text(text)
    length = F.char_length(text) + 1.0
    words, lines = F.split(text, r"\s+"), F.split(text, r"\n")

    def share(pattern: str) -> Column:
        return 1 - F.char_length(F.regexp_replace(text, pattern, "")) / length

    return {
        "symbols": 5 * F.sqrt(share(r"[^\p{L}\p{N}\s]+")),
        "capitals": 5 * share(r"\p{Lu}+"),
        "digits": 5 * share(r"\p{N}+"),
        "new_words": 3.0 * F.size(F.array_distinct(words)) / F.size(words),
        "new_lines": 3.0 * F.size(F.array_distinct(lines)) / F.size(lines),
        "word_length": F.least(length / F.size(words) / 5, F.lit(5.0)),
        "words": F.log10(F.size(words) + 1.0),
        "one": F.lit(1.0),
    }


def learn_quality(docs: DataFrame, text: str, label: str, key: str,
                  sample: int = SAMPLE) -> dict[str, float]:
    """Factors of the signs, from about ``sample`` documents of each label (1 is good)."""
    features = signs(F.col(text))
    rows = labelled_sample(docs, key, label, sample).select(
        F.col(label).cast("double"), *[c.alias(name) for name, c in features.items()])
    seen = np.array(rows.orderBy(*range(1, len(features) + 2)).collect(), dtype=float)
    seen = seen.reshape(-1, len(features) + 1)
    return dict(zip(features, fit_logistic(seen[:, 1:], seen[:, 0]).tolist(), strict=True))


def site_adjusted(docs: DataFrame, chance: str, host: str, path: str,
                  prior: float = PRIOR) -> DataFrame:
    """``docs`` with ``quality``: the chance in ``chance`` combined with the site's standing.

    A document does not count as evidence for its own site.  NULL hosts and NULL paths are
    sites of their own.
    """
    total, n = docs.agg(F.sum(chance), F.count(chance)).first()
    mean = min(max(total / n, 1e-6), 1 - 1e-6) if n else 0.5
    paths = docs.groupBy(host, path).agg(F.sum(chance).alias("path_sum"), F.count(chance).alias("path_n"))
    hosts = paths.groupBy(host).agg(F.sum("path_sum").alias("host_sum"), F.sum("path_n").alias("host_n"))
    sites = (paths.alias("p").join(hosts.alias("h"), F.col(f"p.{host}").eqNullSafe(F.col(f"h.{host}")))
             .select(F.col(f"p.{host}").alias("site_host"), F.col(f"p.{path}").alias("site_path"),
                     "path_sum", "path_n", "host_sum", "host_n"))
    own = F.col(chance)
    on_host = (F.col("host_sum") - own + prior * mean) / (F.col("host_n") - 1 + prior)
    on_path = (F.col("path_sum") - own + prior * on_host) / (F.col("path_n") - 1 + prior)

    def odds(p: Column) -> Column:
        p = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), p))
        return F.log(p / (1 - p))

    combined = odds(own) + odds(on_path) - odds(F.lit(mean))
    same = docs[host].eqNullSafe(F.col("site_host")) & docs[path].eqNullSafe(F.col("site_path"))
    return docs.join(sites, same).select(*[docs[c] for c in docs.columns],
                                         on_host.alias("host_quality"), on_path.alias("path_quality"),
                                         (1 / (1 + F.exp(-combined))).alias("quality"))


def document_quality(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Quality of every document; its source is the host, its language the path on it."""
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    docs = docs.select("doc_id", "text", "source", "lang")  # other columns may have a label's name
    taught = labelled_sample(labels, "doc_id", "quality", SAMPLE)
    factors = learn_quality(docs.join(F.broadcast(taught.select("doc_id", "quality")), "doc_id"),
                            "text", "quality", "doc_id")
    odds = sum((factors[name] * sign for name, sign in signs(F.col("text")).items()), F.lit(0.0))
    checkpoint_dir(spark)
    own = docs.select("doc_id", "source", "lang",
                      (1 / (1 + F.exp(-odds))).alias("text_quality")).checkpoint()
    return (site_adjusted(own, "text_quality", "source", "lang")
            .select("doc_id", "text_quality", "host_quality", "path_quality", "quality",
                    (F.col("quality") >= threshold).alias("keep")))
