"""Licence detection for every file in a directory tree.

Notices and licence files are matched against known templates by the cosine similarity of sparse
TF-IDF vectors, in the task that reads them. A file without its own notice inherits the licence of
the nearest ancestor directory with a licence file. That step shuffles only paths, never file text.
"""

import itertools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.license_templates import PROPRIETARY, TEMPLATES, UNRECOGNISED
from holdfast.llm.texts import make_text_udf, sanitised_text
from holdfast.operators.joins import lookup_join
from holdfast.workspace import checkpoint

# At or above this similarity, a passage is a verbatim template with little but the names changed.
VERBATIM_COSINE = 0.9

_MATCH_SCHEMA = "license string, similarity double, bundled array<string>"
_LICENSE_FILE = r"(?i)(^|/)((un)?licen[sc]e|copying)([-._][^/]*)?$"
# With no template match, only the extension separates a licence file from code such as license.py.
_PROSE_FILE = r"(?i)(^|/)[^/.]*(\.\d+)*(\.(txt|md|rst))?$"
# Every template that can serve as a notice contains one of these keywords.
_LICENSE_KEYWORDS = (
    "licen",
    "reserved",
    "permission",
    "redistribution",
    "domain",
    "cc0",
)
_PARAGRAPH_BREAK = re.compile(r"\n[^\w\n]*\n")
_SENTENCE_BREAK = re.compile(r"(?<=\w\w\.)\s|\n")
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")


class LicenseMatch(NamedTuple):
    """A text's primary licence, its cosine similarity, and any other licences quoted verbatim."""

    license: str
    similarity: float
    bundled: list[str]


class TemplateIndex:
    """An inverted index of licence templates as L2-normalised unigram and bigram TF-IDF vectors.

    Terms used by fewer licences get higher weights. Each SPDX tag is also indexed as a template.
    """

    def __init__(self, templates: Mapping[str, Sequence[str]] = TEMPLATES):
        entries = [
            (name, template)
            for name, variants in sorted(templates.items())
            for template in (*variants, f"SPDX-License-Identifier: {name}")
        ]
        doc_freq = Counter(
            term
            for _, term in {(n, t) for n, text in entries for t in _extract_terms(text)}
        )
        self.licenses = [name for name, _ in entries]
        self.longest = max(len(_WORD.findall(template)) for _, template in entries)
        self.idf = {
            term: 1 + math.log(len(templates) / count)
            for term, count in doc_freq.items()
        }
        self.postings = defaultdict(list)
        for idx, (_, template) in enumerate(entries):
            for term, weight in self.vector(template).items():
                self.postings[term].append((idx, weight))

    def vector(self, text: str) -> dict[str, float]:
        """Return the unit TF-IDF vector. Unseen terms, such as author names, get the lowest IDF."""
        counts = Counter(_extract_terms(text))
        weights = {
            t: (1 + math.log(count)) * self.idf.get(t, 1.0)
            for t, count in counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def cosines(self, text: str) -> Iterator[tuple[str, float]]:
        """Return (licence, cosine similarity) for each template sharing a term with ``text``."""
        scores = defaultdict(float)
        for term, weight in self.vector(text).items():
            for idx, template_weight in self.postings.get(term, ()):
                scores[idx] += weight * template_weight
        return (
            (self.licenses[idx], round(cosine, 9)) for idx, cosine in scores.items()
        )

    def identify(self, text: str, least_cosine: float) -> LicenseMatch | None:
        """Return the first licence quoted verbatim, or else the best match for any passage.

        The first is preferred because projects list their own licence before those of bundled code.
        Ties are broken by passage order, then by licence name. Many open-source licences also say
        "all rights reserved", so a proprietary match is used only if nothing else matches.
        """

        def best_match(
            candidates: Iterable[tuple[str, float] | None],
        ) -> tuple[str, float] | None:
            eligible = (
                match for match in candidates if match and match[1] >= least_cosine
            )
            return min(
                eligible, key=lambda m: (m[0] == PROPRIETARY, -m[1]), default=None
            )

        match_passage = cache(lambda passage: best_match(sorted(self.cosines(passage))))
        by_paragraph = (
            best_match(map(match_passage, passages))
            for passages in _iter_candidate_passages(text, self.longest)
        )
        matches = [match for match in by_paragraph if match]
        if not matches:
            return None
        verbatim = [
            m for m in matches if m[1] >= VERBATIM_COSINE and m[0] != PROPRIETARY
        ]
        primary, _ = verbatim[0] if verbatim else best_match(matches)
        similarity = max(cosine for name, cosine in matches if name == primary)
        return LicenseMatch(
            primary, similarity, sorted({name for name, _ in verbatim} - {primary})
        )


def detect_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    least_cosine: float = 0.6,
) -> DataFrame:
    """Detect the effective licence for each row of ``doc_id``, ``path`` and ``text``.

    Returns ``doc_id``, ``path``, ``license``, its cosine ``similarity``, any other ``bundled``
    licences, the ``license_path`` of the declaring file, and ``basis``: 'license_file', 'notice',
    'inherited' or 'none'. For 'none', the four licence columns are null. Notices are detected at
    any position in a text of any length.

    A licence file that matches no template is reported as ``UNRECOGNISED`` with similarity 0, so a
    directory with custom terms does not inherit its parent's licence. If a directory has several
    licence files, the highest similarity wins, with ties broken by licence and then path.

    A null or blank text declares no licence but can inherit one. Rows with a null path take no part
    in inheritance. Duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    identify_license = partial(
        TemplateIndex(templates).identify, least_cosine=least_cosine
    )
    identify_udf = make_text_udf(identify_license, _MATCH_SCHEMA)
    # Directory paths start with a slash, and the root is the empty string.
    normalised_path = F.regexp_replace(F.concat(F.lit("/"), "path"), r"/(\.?/)+", "/")
    is_license_file = F.col("path").rlike(_LICENSE_FILE)
    has_license = F.col("license").isNotNull()
    has_license_text = (
        is_license_file
        & F.col("path").rlike(_PROSE_FILE)
        & sanitised_text().rlike(r"\S")
    )
    unrecognised = F.expr(
        f"struct('{UNRECOGNISED}' AS license, 0D AS similarity, array() AS bundled)"
    )
    match = F.coalesce(
        identify_udf(sanitised_text()), F.when(has_license_text, unrecognised)
    )
    matched = checkpoint(
        files.select("doc_id", "path", match.alias("match"))
        .select("doc_id", "path", "match.*")
        .withColumn("folder", F.regexp_replace(normalised_path, r"/[^/]*\z", ""))
    )

    declared = F.struct(
        "license", "similarity", "bundled", F.col("path").alias("license_path")
    )
    preferred = F.min_by(declared, F.struct(-F.col("similarity"), "license", "path"))
    folder_licenses = (
        matched.filter(is_license_file & has_license).groupBy("folder").agg(preferred)
    )
    inherited = _resolve_inherited_licenses(
        matched.select("folder").dropna().distinct(), folder_licenses
    )
    basis = (
        F.when(has_license, F.when(is_license_file, "license_file").otherwise("notice"))
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        lookup_join(matched, inherited, "folder")
        .withColumn(
            "applies", F.when(has_license, declared).otherwise(F.col("inherited"))
        )
        .select("doc_id", "path", "applies.*", basis.alias("basis"))
    )


def _resolve_inherited_licenses(
    folders: DataFrame, folder_licenses: DataFrame
) -> DataFrame:
    """Return each directory's ``inherited`` licence, from itself or its nearest licensed ancestor."""
    segments = F.split("folder", "/")
    ancestors = folders.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.size(segments)))
    )
    ancestors = ancestors.withColumn(
        "ancestor", F.array_join(F.slice(segments, 1, "depth"), "/")
    )
    matched = lookup_join(
        ancestors, folder_licenses.toDF("ancestor", "inherited"), "ancestor"
    ).dropna()
    return matched.groupBy("folder").agg(
        F.max_by("inherited", "depth").alias("inherited")
    )


def _iter_candidate_passages(text: str, max_words: int) -> Iterator[list[str]]:
    """Yield candidate passages for each paragraph containing a licence keyword, in text order.

    Candidates are the paragraph, its lines and sentences that contain a keyword, and a window of
    ``max_words`` words from its start, since a template may span several paragraphs.
    """

    def has_keyword(passage: str) -> bool:
        return any(map(passage.__contains__, _LICENSE_KEYWORDS))

    text, start = text.lower(), 0
    for paragraph in filter(
        has_keyword, _PARAGRAPH_BREAK.split(text) if has_keyword(text) else []
    ):
        start = text.index(paragraph, start)
        window = " ".join(
            word[0] for word in itertools.islice(_WORD.finditer(text, start), max_words)
        )
        fragments = paragraph.splitlines() + _SENTENCE_BREAK.split(paragraph)
        yield [paragraph, window, *filter(has_keyword, fragments)]
        start += len(paragraph)


def _extract_terms(text: str) -> list[str]:
    words = _WORD.findall(
        text.lower().replace("licence", "license").replace("gplv", "gpl v")
    )
    return [*words, *map(" ".join, itertools.pairwise(words))]
