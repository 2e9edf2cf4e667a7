"""URL filtering with explicit allow/block rules, falling back to a weighted vocabulary of suspicious terms."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
    when,
)

from outlay.llm.workers import map_partitions

# Terms for which a single match indicates an adult, gambling, counterfeit-drug or piracy site.
STRICT_TERMS = "camgirl camgirls casino casinos cialis hentai keygen milf porn porno pornography viagra warez xxx".split()
# Weights for terms that are common on such sites and in spam, but harmless in isolation.
SOFT_TERMS = {
    **dict.fromkeys(
        "adult bet bets betting erotic escort escorts gambling jackpot nude payday pills".split(),
        1.5,
    ),
    **dict.fromkeys("poker roulette sex sexy slots spam".split(), 1.5),
    **dict.fromkeys(
        "ads bonus cheap crack dating loans lottery pharmacy prize replica torrent".split(),
        1.0,
    ),
    **dict.fromkeys("track tracker tracking webcam win".split(), 1.0),
    **dict.fromkeys(
        "buy cash click deals discount farm free hot live online".split(), 0.5
    ),
}

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An ``allow`` or ``block`` rule matching a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class Vocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked by any ``strict`` term, or by at least ``least_soft_terms`` distinct ``soft`` terms
    whose total weight reaches ``soft_limit``.
    """

    strict: Sequence[str] = tuple(STRICT_TERMS)
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    least_soft_terms: int = 2
    soft_limit: float = 2.0


class TermFinder:
    """Finds all terms of a vocabulary in one pass over a URL, with an Aho-Corasick automaton."""

    def __init__(self, terms: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term in terms:
            self._automaton.add_word(term.lower(), (term, len(term.lower())))
        self._automaton.make_automaton()

    def terms_in(self, url: str | None) -> set[str]:
        """Return the terms in the percent-decoded URL, ignoring case and skipping matches adjacent to a letter."""
        if not url or not len(self._automaton):
            return set()
        text = f" {unquote(url).lower()} "
        return {
            term
            for end, (term, length) in self._automaton.iter(text)
            if not (text[end - length].isalpha() or text[end + 1].isalpha())
        }


def _with_term_hits(urls: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strict = set(vocabulary.strict)
        finder = TermFinder([*vocabulary.soft, *strict])
        for batch in batches:
            matches = [finder.terms_in(url) for url in batch["url"].to_pylist()]
            soft_weights = [
                [vocabulary.soft[term] for term in sorted(terms - strict)]
                for terms in matches
            ]
            yield (
                batch.append_column(
                    "strict_hits",
                    pa.array([len(terms & strict) for terms in matches], pa.int32()),
                )
                .append_column(
                    "soft_hits", pa.array(map(len, soft_weights), pa.int32())
                )
                .append_column(
                    "soft_weight", pa.array(map(sum, soft_weights), pa.float64())
                )
            )

    return map_partitions(
        urls,
        count_hits,
        "page_id long, url string, strict_hits int, soft_hits int, soft_weight double",
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching ``rule``, the ``verdict`` and term hits for each row.

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches, the verdict
    is based on vocabulary hits in the full URL. A URL that is null or lacks ``://`` has an empty host and path.
    Null and duplicate ids are preserved, other columns are ignored, and empty input gives empty output.
    No shuffle is required.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_matches = (
        when(
            rule.fits(col("host"), col("path")),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted_rules
    )
    is_suspicious = (col("strict_hits") > 0) | (
        (col("soft_hits") >= vocabulary.least_soft_terms)
        & (col("soft_weight") >= vocabulary.soft_limit)
    )
    return (
        _with_term_hits(
            pages.select(col("page_id").cast("long"), col("url").cast("string")),
            vocabulary,
        )
        .withColumns(
            {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
        )
        .withColumn("fit", coalesce(*rule_matches, lit(None).cast("array<string>")))
        .select(
            "page_id",
            "host",
            "path",
            col("fit")[0].alias("rule"),
            coalesce(
                col("fit")[1], when(is_suspicious, "block").otherwise("allow")
            ).alias("verdict"),
            "strict_hits",
            "soft_hits",
            "soft_weight",
        )
    )
