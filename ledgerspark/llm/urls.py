"""Allows or blocks pages by url: rules first, a small learnt model for the rest.

A rule is a host with a path, such as ``example.net/en/``; it fits the host and all its
subdomains where the url's path begins with the rule's, and the longest rule wins.

Urls that no rule decides are judged by logistic regression on hashed character n-grams
of host and path.  It learns from a small table of labelled urls: the one given, or
``labelled_urls.txt`` beside this module, whose urls are made up after common kinds of
spam and of ordinary pages.

Odd input: a null url, or one without ``://``, has an empty host and path, fits no rule
and gets the verdict of the model's intercept; repeated rows are judged alike; an
empty table of labelled urls allows everything.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.words import MULTIPLIER, U64, mix, slices, utf8

#: Hash space of the n-grams, and most labelled urls that are learnt from.
SLOTS, MOST_LABELLED = 1 << 14, 20_000
LENGTHS = (3, 4, 5)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEFAULT_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    part = lambda n: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n)
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def ngrams(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Url and slot of each character n-gram, host and path apart, each once per url."""
    urls, slots = [], []
    for salt, column in enumerate((hosts, paths)):
        data, offsets = utf8(column)
        for length in LENGTHS:
            if (size := len(data) - length + 1) <= 0:
                continue
            code = np.full(size, salt * 8 + length, U64)
            for k in range(length):
                code = code * U64(MULTIPLIER) + data[k:size + k]
            url = np.searchsorted(offsets, np.arange(size), "right") - 1
            whole = np.arange(size) + length <= offsets[url + 1]
            urls.append(url[whole])
            slots.append((mix(code[whole]) % U64(SLOTS)).astype(np.int64))
    if not urls:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.divmod(np.unique(np.concatenate(urls) * SLOTS + np.concatenate(slots)), SLOTS)


@dataclass
class Model:
    weights: np.ndarray
    intercept: float

    def chance(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """Probability that each url should be blocked."""
        url, slot = ngrams(hosts, paths)
        return 1 / (1 + np.exp(-np.clip(self.intercept + np.bincount(url, self.weights[slot], len(hosts)), -500, 500)))


def fit(hosts: pa.Array, paths: pa.Array, blocked: np.ndarray, steps: int = 150, rate: float = 0.1, shrink: float = 1e-3) -> Model:
    """Logistic regression by full gradients with adaptive steps."""
    if not len(blocked):
        return Model(np.zeros(SLOTS), -5.0)
    url, slot = ngrams(hosts, paths)
    model, seen = Model(np.zeros(SLOTS), 0.0), np.full(SLOTS + 1, 1e-8)
    for _ in range(steps):
        total = model.intercept + np.bincount(url, model.weights[slot], len(blocked))
        error = (1 / (1 + np.exp(-np.clip(total, -500, 500))) - blocked) / len(blocked)
        gradient = np.append(np.bincount(slot, error[url], SLOTS) + shrink * model.weights / SLOTS, error.sum())
        seen += gradient**2
        step = rate * gradient / np.sqrt(seen)
        model = Model(model.weights - step[:-1], model.intercept - float(step[-1]))
    return model


def labelled_urls() -> pa.Table:
    """``host``, ``path`` and ``verdict`` of the urls beside this module."""
    lines = (Path(__file__).parent / "labelled_urls.txt").read_text(encoding="utf-8").split("\n")
    rows = [line.split(" ") for line in lines if line]
    return pa.table({name: [row[i] for row in rows] for i, name in enumerate(["verdict", "host", "path"])})


def learn(table: pa.Table) -> Model:
    """A model from labelled urls."""
    blocked = np.array([v == "block" for v in table["verdict"].to_pylist()], float)
    return fit(table["host"].combine_chunks(), table["path"].combine_chunks(), blocked)


def judge(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row."""
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        model = learn(labelled_urls())
    else:  # a bounded part, chosen by a hash
        model = learn(labelled.select("host", "path", "verdict").distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(MOST_LABELLED).toArrow())

    def run(batches):
        for batch in batches:
            for part in slices(batch, "path"):
                chance = model.chance(part.column("host"), part.column("path"))
                learnt = np.where(chance > 0.5, "block", "allow")
                verdict = [rules[r] if r is not None else v for r, v in zip(part.column("rule").to_pylist(), learnt.tolist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(verdict, pa.string()), pa.array(chance)], [*part.schema.names, "verdict", "block_probability"])

    kind = dict(pages.dtypes)["page_id"]
    return urls.mapInArrow(run, f"page_id {kind}, host string, path string, rule string, verdict string, block_probability double")


def judged_pages(spark, folder: str) -> DataFrame:
    return judge(spark.read.parquet(f"{folder}/pages.parquet"), DEFAULT_RULES)
