"""Judge URLs against many wildcard rules at once with a bit-parallel automaton.

Every rule is a glob over the canonical URL (lower-cased host, then path). A
glob is one row of states, one bit each, and all rows lie side by side in a few
64-bit words. Reading a character takes one shift and two masks for all rules
together: a state passes on if the next glob character fits, and stays if it
stands at a wildcard that may take the character. The automaton runs over all
URLs of an Arrow batch at the same time, position by position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class PathRule:
    """A verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> tuple[str, str]:
        return f"{self.name}**", f"*.{self.name}**"


# Which parts of the web to take, by host and path; the longest fitting rule wins.
PATH_RULES = (
    PathRule("allow", "com", "/"),
    PathRule("block", "example.com", "/en/"),
    PathRule("allow", "www.example.com", "/en/"),
    PathRule("block", "net", "/es/"),
    PathRule("block", "net", "/fr/"),
)


def read_globs(text: str) -> list[str]:
    """Globs from a list with one on each line; empty lines and those that begin with # are left out."""
    lines = (line.strip() for line in text.splitlines())
    return [line for line in lines if line and not line.startswith("#")]


# Where no rule fits, URLs that fit one of these are blocked.
BLOCKED_GLOBS = tuple(read_globs(files("tradewind.llm").joinpath("blocked_urls.txt").read_text("utf-8")))


class GlobAutomaton:
    """All globs in one set of masks. ``*`` stands for any run without a slash, ``**`` for any run."""

    def __init__(self, globs: Sequence[str]):
        self.starts, self.ends, steps, loops = [], [], [], []
        for glob in globs:
            self.starts.append(len(steps))
            steps.append(None)  # the state before the first character; nothing leads to it
            loops.append("")
            data = glob.encode()
            at = 0
            while at < len(data):
                if data[at : at + 1] == b"*":
                    stars = 2 if data[at : at + 2] == b"**" else 1
                    loops[-1] = max(loops[-1], "*" * stars)
                    at += stars
                else:
                    steps.append(data[at])
                    loops.append("")
                    at += 1
            self.ends.append(len(steps) - 1)
        self.words = -(-len(steps) // 64)
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.first = np.zeros(self.words, np.uint64)
        for state, (byte, loop) in enumerate(zip(steps, loops)):
            word, bit = state // 64, np.uint64(1 << state % 64)
            if byte is not None:
                self.step[byte, word] |= bit
            if loop:
                self.stay[:, word] |= bit
            if loop == "*":
                self.stay[ord("/"), word] &= ~bit
        for state in self.starts:
            self.first[state // 64] |= np.uint64(1 << state % 64)

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """A row for each text and a column for each glob: does the glob fit the whole text?"""
        data = [text.encode() for text in texts]
        lengths = np.array([len(d) for d in data], np.int64)
        order = np.argsort(-lengths, kind="stable")  # those still being read stay in front
        joined = np.frombuffer(b"".join(data) + b"\0", np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        left = lengths[order]
        states = np.tile(self.first, (len(data), 1))
        active = len(data)
        for at in range(int(left[0]) if active else 0):
            active = int(np.searchsorted(-left[:active], -at, "left"))
            byte = joined[begins[:active] + at]
            now = states[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:active] = moved & self.step[byte] | now & self.stay[byte]
        ends = np.array(self.ends, np.int64)
        found = np.zeros((len(data), len(ends)), bool)
        found[order] = states[:, ends // 64] >> (ends % 64).astype(np.uint64) & np.uint64(1) != 0
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both are empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[PathRule] = PATH_RULES,
    blocked: Sequence[str] = BLOCKED_GLOBS,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """One row (id, host, path, rule, verdict) per page.

    ``rule`` is the longest fitting rule (of equal ones the first), null if none
    fits; then any fitting glob of ``blocked`` blocks the page. Null URLs and
    URLs without a scheme have an empty host and path, which no rule fits.
    Repeated rows each get their verdict.
    """
    rules = sorted(rules, key=lambda rule: -len(rule.name))
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs()] + list(blocked))
    names = np.array([rule.name for rule in rules] + [None], object)
    verdicts = np.array([rule.verdict for rule in rules] + [None], object)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = automaton.matches((batch["host"] + batch["path"]).tolist())
            fits = found[:, : 2 * len(rules)].reshape(len(batch), len(rules), 2).any(axis=2)
            fits = np.hstack([fits, np.ones((len(batch), 1), bool)])  # the last: no rule
            best = fits.argmax(axis=1)
            other = np.where(found[:, 2 * len(rules) :].any(axis=1), "block", "allow")
            yield batch.assign(rule=names[best], verdict=np.where(best < len(rules), verdicts[best], other))

    host, path = url_parts(F.col(url_column).cast("string"))
    rows = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    kind = rows.schema["id"].dataType.simpleString()
    judged = rows.mapInPandas(judge, f"id {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_column)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which crawled pages to keep, by their URLs."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
