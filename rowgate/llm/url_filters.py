"""Judge URLs by glob rules, all at once, with a bit-parallel automaton.

Every rule is a run of bits in a few machine words: one bit for its start and one for each character. A table gives, for
each byte, the bits that this byte may lead to (Shift-And) and those at which a wildcard may stay. So a few shifts and
masks move all rules one byte ahead, and they do so for many URLs together. Host and path are separated by a symbol that
no wildcard of a host can pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.llm.words import text_buffer

#: Symbols are bytes, and this one between host and path.
BOUNDARY = 256
#: Machine words of states that are held at once.
CELLS = 1 << 20

#: Sites to take and to leave out. The longest that fits a page decides.
SITE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
#: For pages of all other sites: advertisements and trackers, pages without prose, and files that aren't pages.
PAGE_PATTERNS = [("block", x) for x in (
    "ad.*/*", "ads.*/*", "ads-*/*", "*.ad.*/*", "*.ads.*/*", "*.ads-*/*", "*tracker*/*", "*tracking*/*",
    "*/cart/*", "*/checkout/*", "*/login*", "*/search/*", "*/wp-admin/*",
    "*/*.css", "*/*.exe", "*/*.gif", "*/*.jpg", "*/*.js", "*/*.png", "*/*.zip",
)]


class GlobAutomaton:
    """Simulates glob rules, each a pattern for the host and one for the path, over many URLs.

    ``*`` stands for any text and ``?`` for any one character; a pattern has to fit from start to end.
    """

    def __init__(self, rules: Sequence[tuple[str, str]]):
        leads, stays, ends, starts = [], [], [], []
        for host, path in rules:
            starts.append(len(leads))
            leads.append([])
            stays.append([])
            for symbol in [*host, None, *path]:
                if symbol == "*":
                    stays[-1] = range(256)
                elif symbol == "?":  # its first byte, then those that go on with the character
                    leads.append([x for x in range(256) if not 0x80 <= x < 0xC0])
                    stays.append(range(0x80, 0xC0))
                else:
                    for byte in [BOUNDARY] if symbol is None else symbol.encode():
                        leads.append([byte])
                        stays.append([])
            ends.append(len(leads) - 1)
        self.width = -(-len(leads) // 64) or 1
        self.lead, self.stay = self._table(leads), self._table(stays)
        self.start = np.zeros(self.width, np.uint64)
        for bit in starts:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)
        self.end = np.array(ends, np.int64)

    def _table(self, symbols: list[Sequence[int]]) -> np.ndarray:
        table = np.zeros((BOUNDARY + 1, self.width), np.uint64)
        for bit, own in enumerate(symbols):
            table[list(own), bit // 64] |= np.uint64(1 << bit % 64)
        return table

    def fits(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """Whether each URL (row) fits each rule (column)."""
        step = max(1, CELLS // self.width)
        parts = [self._run(hosts.slice(k, step), paths.slice(k, step)) for k in range(0, len(hosts), step)]
        return np.concatenate([np.zeros((0, len(self.end)), bool), *parts])

    def _run(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        (host, host_at), (path, path_at) = text_buffer(hosts), text_buffer(paths)
        symbols = np.full(len(host) + len(path) + len(hosts), BOUNDARY, np.int16)
        first = host_at[:-1] + path_at[:-1] + np.arange(len(hosts))
        symbols[np.arange(len(host)) + np.repeat(first - host_at[:-1], np.diff(host_at))] = host
        symbols[np.arange(len(path)) + np.repeat(first + np.diff(host_at) + 1 - path_at[:-1], np.diff(path_at))] = path
        length = np.diff(host_at) + np.diff(path_at) + 1
        order = np.argsort(-length, kind="stable")
        first, running = first[order], np.searchsorted(-length[order], -np.arange(length.max(initial=0)))
        state = np.tile(self.start, (len(hosts), 1))
        for k, n in enumerate(running.tolist()):  # longer URLs come first, so those still running lie together
            byte, now = symbols[first[:n] + k], state[:n]
            ahead = now << np.uint64(1)
            ahead[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = ahead & self.lead[byte] | now & self.stay[byte]
        out = np.empty((len(hosts), len(self.end)), bool)
        out[order] = state[:, self.end // 64] >> (self.end % 64).astype(np.uint64) & np.uint64(1)
        return out


def _site(rule: str) -> tuple[str, str]:
    """The host with all its subdomains, and every path that starts with the rule's."""
    host, slash, path = rule.partition("/")
    return f"*.{host.lower()}", f"{slash}{path}*"


def _pattern(rule: str) -> tuple[str, str]:
    host, slash, path = rule.partition("/")
    return f".{host.lower()}", f"/{path}" if slash else "*"


def judge_urls(
    pages: DataFrame, sites: Sequence[tuple[str, str]] = (), patterns: Sequence[tuple[str, str]] = (), otherwise: str = "allow", url: str = "url"
) -> DataFrame:
    """The rows of ``pages`` with the ``host`` and ``path`` of their URL, and a ``verdict``.

    Rules are pairs of a verdict and a text. A site such as ``example.org/en/`` fits its host, all subdomains and every
    path that starts with its own; the longest that fits decides (of equally long ones, the first) and is returned as
    ``rule``. Without one the first fitting pattern decides, returned as ``pattern``: a glob for the host, a slash and a
    glob for the path, or for the host alone. If none fits either, the verdict is ``otherwise``.

    A host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, its letters A-Z in lower case; a path follows it
    up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Existing columns of the added names are
    replaced, and every row is judged for itself.
    """
    added = ["host", "path", "rule", "pattern", "verdict"]
    after = F.when(F.locate("://", F.col(f"`{url}`")) > 0, F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise("")
    kept = [x for x in pages.columns if x not in added]
    parts = pages.select("*", F.regexp_extract(after, "^([^/?#]*)([^?#]*)", 1).alias("url host"), F.regexp_extract(after, "^([^/?#]*)([^?#]*)", 2).alias("url path"))
    upper, lower = (bytes(range(x, x + 26)).decode() for x in (65, 97))
    parts = parts.select(*(f"`{x}`" for x in kept), F.translate("url host", upper, lower).alias("host"), F.col("url path").alias("path"))
    ranked = sorted(sites, key=lambda x: -len(x[1]))
    rules = [*ranked, *patterns]
    automaton = GlobAutomaton([*(_site(x) for _, x in ranked), *(_pattern(x) for _, x in patterns)])
    sent = pages.sparkSession.sparkContext.broadcast(automaton)
    choices = pa.table({
        "rule": pa.array([*(x for _, x in ranked), *[None] * len(patterns), None], pa.string()),
        "pattern": pa.array([*[None] * len(ranked), *(x for _, x in patterns), None], pa.string()),
        "verdict": pa.array([*(x for x, _ in rules), otherwise], pa.string()),
    })

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dotted = pc.binary_join_element_wise("", batch["host"], ".")
            fits = np.column_stack([sent.value.fits(dotted, batch["path"]), np.ones(batch.num_rows, bool)])
            chosen = choices.take(pa.array(fits.argmax(1))).combine_chunks()
            yield pa.record_batch([*batch.columns, *(chosen[x].combine_chunks() for x in choices.column_names)], names=[*batch.schema.names, *choices.column_names])

    texts = [T.StructField(x, T.StringType()) for x in added]
    return parts.mapInArrow(judge, T.StructType([*(pages.schema[x] for x in kept), *texts]))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages to take, by their URL."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url"), SITE_RULES, PAGE_PATTERNS).drop("url")
