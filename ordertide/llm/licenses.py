"""Detect license texts and notices in documents using the Dice coefficient over word bigrams.

Texts are normalized to lowercase words, so punctuation, comment markers and line wrapping are ignored. A license is
usually a small part of its document, so every span is a candidate. The Dice coefficient of a span with n bigrams
and a template with m is at most 2 min(n, m) / (n + m). This upper bound prunes nearly all templates for a document,
and all but a few span lengths for the remaining templates.
"""

from __future__ import annotations

import math
import tomllib
from collections.abc import Iterator, Sequence
from importlib.resources import files
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ordertide.llm.arrays import concat_ranges, run_start_mask, run_lengths, mix64
from ordertide.llm.characters import CharacterBatch, Words
from ordertide.llm.documents import with_arrow_columns

# Templates are serialized to every task, so cap their size. The limit is several times the full SPDX license list.
MAX_TEMPLATE_CHARACTERS = 20_000_000

# British spellings are normalized to their American equivalents before matching.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
}
_RESULT_SCHEMA = "license string, dice double, matches array<struct<license: string, dice: double, start: long, end: long>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_RESULT_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "matches": pa.list_(_MATCH_ARROW_TYPE),
    }
)


class LicenseTemplate(NamedTuple):
    """A license ID and one reference text to match against."""

    license: str
    text: str


class _MatchSpan(NamedTuple):
    """A span of words, ``first`` to ``last`` inclusive, with ``shared`` bigrams in common with a template."""

    dice: float
    shared: int
    template: int
    first: int
    last: int


def load_default_templates() -> list[LicenseTemplate]:
    """Load the texts, titles, headers, one-line notices and SPDX tags of common software and content licenses."""
    catalog = tomllib.loads(
        files(__package__).joinpath("licenses.toml").read_text(encoding="utf-8")
    )
    templates = []
    for license_id, entry in catalog["licenses"].items():
        notices = [
            f"{prefix} {name}"
            for prefix in catalog["lead_ins"]
            for name in entry.get("names", [])
        ]
        spdx_tag = (
            f"SPDX-License-Identifier: {license_id}"
            if entry.get("spdx", True)
            else None
        )
        texts = [*entry.get("texts", []), entry.get("title"), *notices, spdx_tag]
        templates += [LicenseTemplate(license_id, text) for text in texts if text]
    return templates


def read_templates(folder: str) -> list[LicenseTemplate]:
    """Read one template per ``<license>.txt`` file in a local folder, the layout SPDX uses for full license texts."""
    paths = sorted(path for path in Path(folder).iterdir() if path.suffix == ".txt")
    return [
        LicenseTemplate(path.stem, path.read_text(encoding="utf-8")) for path in paths
    ]


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate], threshold: float = 0.85
) -> DataFrame:
    """Add ``matches``, the spans whose Dice coefficient with a template is at least ``threshold``, in text order.

    Each match has a ``license``, a ``dice`` score, and ``start`` and ``end`` character offsets. Overlaps are resolved
    by most shared bigrams, then highest score, then template order. The top-level ``license`` and ``dice`` columns hold
    the document's best match by the same ranking, or null if there is none, as for null and empty texts.
    A long license name plus version makes up most of a notice, so even a mention can match, with ``dice`` below 1.

    Each row is scanned independently on its full text, including duplicates and rows with a null ID. Existing columns
    with the output names are overwritten, other columns are preserved, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(f"the templates exceed {MAX_TEMPLATE_CHARACTERS} characters")
    return with_arrow_columns(
        docs, _TemplateIndex(templates, threshold).scan, _RESULT_SCHEMA
    )


class _TemplateIndex:
    """Inverted index from each bigram to the templates that contain it and its frequency in each."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float) -> None:
        self._licenses = [template.license for template in templates]
        self._threshold = threshold
        self._variants = pd.Index(_tokenize(list(_SPELLING_VARIANTS)).hashes)
        self._standard = _tokenize(list(_SPELLING_VARIANTS.values())).hashes
        words = _tokenize([template.text for template in templates])
        positions, bigrams = self._bigrams(words)
        self._sizes = np.bincount(words.texts[positions], minlength=len(templates))
        self._least_shared = np.ceil(
            self._sizes * threshold / (2 - threshold) - 1e-9
        ).astype(int)
        postings = pd.DataFrame(
            {"bigram": bigrams, "template": words.texts[positions]}
        ).groupby(["bigram", "template"])
        postings = postings.size().reset_index(name="count")
        self._templates = postings["template"].to_numpy()
        self._counts = postings["count"].to_numpy()
        is_run_start = run_start_mask(postings["bigram"].to_numpy())
        self._known = pd.Index(postings["bigram"][is_run_start])
        self._first_posting = np.flatnonzero(is_run_start)
        self._postings = run_lengths(is_run_start)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the best match and all non-overlapping matches for each text."""
        words = Words(CharacterBatch(texts))
        rows: list[dict] = [{"matches": []} for _ in range(len(texts))]
        is_matched = np.zeros(len(words), bool)
        for span in sorted(
            self._passages(words),
            key=lambda s: (-s.shared, -s.dice, s.template, s.first),
        ):
            if not is_matched[span.first : span.last + 1].any():
                is_matched[span.first : span.last + 1] = True
                start, end = words.extents(span.first, span.last)
                match_fields = {
                    "license": self._licenses[span.template],
                    "dice": span.dice,
                }
                text_idx = words.texts[span.first]
                rows[text_idx] = match_fields | rows[text_idx]
                rows[text_idx]["matches"].append(
                    match_fields | {"start": start, "end": end}
                )
        for row in rows:
            row["matches"].sort(key=lambda match: match["start"])
        return pa.array(rows, _RESULT_ARROW_TYPE)

    def _bigrams(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the position (index of the first word) and hash of each bigram."""
        variant_indices = self._variants.get_indexer(words.hashes)
        hashes = np.where(
            variant_indices < 0, words.hashes, self._standard[variant_indices]
        )
        positions = np.flatnonzero(words.texts[:-1] == words.texts[1:])
        return positions, mix64(hashes[positions]) + hashes[positions + 1]

    def _passages(self, words: Words) -> Iterator[_MatchSpan]:
        """Yield candidate spans, skipping templates that share too few bigrams with a text."""
        positions, bigrams = self._bigrams(words)
        bigram_ids = self._known.get_indexer(bigrams)
        positions = positions[bigram_ids >= 0]
        bigram_ids = bigram_ids[bigram_ids >= 0]
        fanout = self._postings[bigram_ids]
        positions = np.repeat(positions, fanout)
        postings = np.repeat(self._first_posting[bigram_ids], fanout) + concat_ranges(
            fanout
        )
        order = np.argsort(self._templates[postings], kind="stable")
        positions = positions[order]
        postings = postings[order]
        is_run_start = run_start_mask(self._templates[postings], words.texts[positions])
        starts = np.flatnonzero(is_run_start)
        hit_counts = run_lengths(is_run_start)
        is_candidate = (
            hit_counts >= self._least_shared[self._templates[postings[starts]]]
        )
        for start, count in zip(starts[is_candidate], hit_counts[is_candidate]):
            yield from self._best_passages(
                positions[start : start + count], postings[start : start + count]
            )

    def _best_passages(
        self, positions: np.ndarray, postings: np.ndarray
    ) -> Iterator[_MatchSpan]:
        """Yield the best-scoring span from each start, given all positions of one template's bigrams in a text.

        Bigrams are compared as multisets: each counts at most as often as it occurs in the template.
        """
        template_idx = self._templates[postings[0]]
        template_size = self._sizes[template_idx]
        min_shared = self._least_shared[template_idx]
        max_span_length = math.floor(
            template_size * (2 - self._threshold) / self._threshold + 1e-9
        )
        ends = np.searchsorted(positions, positions + max_span_length)
        # If a bigram occurs k times in the template, a hit is not counted in spans that include its k-th previous hit.
        order = np.argsort(postings, kind="stable")
        max_counts = self._counts[postings[order]]
        exceeds_count = (
            concat_ranges(run_lengths(run_start_mask(postings[order]))) >= max_counts
        )
        kth_previous_hit = np.full(len(positions), -1)
        kth_previous_hit[order[exceeds_count]] = order[
            (np.arange(len(order)) - max_counts)[exceeds_count]
        ]
        for start in np.flatnonzero(ends - np.arange(len(positions)) >= min_shared):
            window = slice(start, ends[start])
            shared_counts = np.cumsum(kth_previous_hit[window] < start)
            dice = (
                2
                * shared_counts
                / (positions[window] - positions[start] + 1 + template_size)
            )
            best_idx = dice.argmax()
            if dice[best_idx] >= self._threshold:
                yield _MatchSpan(
                    dice[best_idx],
                    shared_counts[best_idx],
                    template_idx,
                    positions[start],
                    positions[start + best_idx] + 1,
                )


def _tokenize(texts: list[str]) -> Words:
    return Words(CharacterBatch(pa.array(texts, pa.binary())))
