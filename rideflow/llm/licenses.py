"""Detect short license notices with fuzzy matching.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
A single pass over the text finds all seeds, then the words around each hit are verified within
the allowed edit distance. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rideflow.llm.corpus import map_texts

# Words are runs of ASCII letters, digits and non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_SEPARATORS_TO_SPACES = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class Notice:
    """A phrase to search for, its license label and the maximum edit distance allowed."""

    phrase: str
    label: str
    max_edits: int


# The names of the four most common licenses.
COMMON_NOTICES = (
    Notice("gnu general public license", "gpl", 3),
    Notice("apache license", "apache", 1),
    Notice("cc by", "cc-by", 0),
    Notice("mit license", "mit", 1),
)

# Adds more license names and the opening words of well-known license grants.
NOTICES = (
    *COMMON_NOTICES,
    Notice("gnu lesser general public license", "lgpl", 2),
    Notice("gnu affero general public license", "agpl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("bsd license", "bsd", 1),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("cc by nc", "cc-by-nc", 0),
    Notice("cc by nd", "cc-by-nd", 0),
    Notice("cc by sa", "cc-by-sa", 0),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("released into the public domain", "public-domain", 3),
    Notice("all rights reserved", "all-rights-reserved", 2),
)


def find_license_notices(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and matched ``notices`` in order of appearance.

    Notices match whole words, ignoring ASCII case and differences in separators. Each match has a
    ``label``, a ``phrase``, the number of ``edits``, the zero-based index of its first ``word``,
    and ``start`` and ``end`` offsets in code points. When matches of one phrase overlap, the one
    with the fewest edits is kept, with ties broken by position. Exact matches are always kept.

    Null and empty texts have no words and no notices. Rows are processed independently, including
    duplicates and rows with a null id.
    """
    matcher = _NoticeMatcher(notices)

    def scan_texts(texts: pa.StringArray) -> list[tuple]:
        return [matcher.scan(text) for text in texts.cast(pa.binary()).to_pylist()]

    notice_ddl = (
        "label string, phrase string, edits int, word long, start long, end long"
    )
    return map_texts(
        documents, scan_texts, f"n_words long, notices array<struct<{notice_ddl}>>"
    )


class _NoticeMatch(NamedTuple):
    edits: int
    start: int
    end: int
    notice: int


class _NoticeMatcher:
    def __init__(self, notices: Sequence[Notice]):
        self._notices = list(notices)
        self._phrases = [_normalize_text(notice.phrase.encode()) for notice in notices]
        self._patterns = []
        self._seeds = ahocorasick.Automaton()
        for notice_id, (notice, phrase) in enumerate(zip(notices, self._phrases)):
            num_seeds = notice.max_edits + 1
            if not 0 < num_seeds <= len(phrase):
                raise ValueError(
                    f"{notice.phrase!r} cannot take {notice.max_edits} edits"
                )
            self._patterns.append(
                [
                    regex.compile(f"(?:{regex.escape(phrase)}){{e<={n}}}")
                    for n in range(num_seeds)
                ]
            )
            for start, end in pairwise(
                len(phrase) * n // num_seeds for n in range(num_seeds + 1)
            ):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_id, end)]
                )
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        normalized = _normalize_text(text)
        matches = filter(
            None,
            (self._verified(normalized, *hit) for hit in self._candidates(normalized)),
        )
        matches = _remove_overlaps(set(matches))
        return normalized.count(" ") + bool(normalized), (
            list(self._located(text, matches)) if matches else []
        )

    def _candidates(self, normalized: str) -> set[tuple[int, int]]:
        """Return (notice index, start offset assuming no edits) for each seed hit."""
        hits = self._seeds.iter(normalized) if self._notices else ()
        return {
            (notice_id, last + 1 - end)
            for last, entries in hits
            for notice_id, end in entries
        }

    def _verified(
        self, normalized: str, notice_id: int, start: int
    ) -> _NoticeMatch | None:
        """Return the word-aligned match near ``start`` with the fewest edits, if there is one."""
        length = len(self._phrases[notice_id])
        max_edits = self._notices[notice_id].max_edits
        starts = [
            pos + 1 for pos in _word_boundaries_near(normalized, start - 1, max_edits)
        ]
        spans = list(
            product(
                starts, _word_boundaries_near(normalized, start + length, max_edits)
            )
        )
        for edits, pattern in enumerate(self._patterns[notice_id]):
            for begin, end in spans:
                if abs(end - begin - length) <= edits and pattern.fullmatch(
                    normalized[begin:end]
                ):
                    return _NoticeMatch(edits, begin, end, notice_id)
        return None

    def _located(self, text: bytes, matches: list[_NoticeMatch]) -> Iterator[tuple]:
        """Map offsets in the normalized text to word indices and offsets in the original."""
        spans = np.array([word.span() for word in _WORD.finditer(text.decode())])
        normalized_ends = np.cumsum(spans[:, 1] - spans[:, 0] + 1) - 1
        for match in matches:
            notice = self._notices[match.notice]
            first, last = np.searchsorted(normalized_ends, [match.start, match.end])
            yield notice.label, notice.phrase, match.edits, first, spans[
                first, 0
            ], spans[last, 1]


def _normalize_text(text: bytes) -> str:
    """Lowercase ASCII letters and join the words with single spaces."""
    return b" ".join(text.lower().translate(_SEPARATORS_TO_SPACES).split()).decode()


def _word_boundaries_near(normalized: str, offset: int, radius: int) -> list[int]:
    positions = range(
        max(offset - radius, -1), min(offset + radius, len(normalized)) + 1
    )
    return [
        pos
        for pos in positions
        if pos in (-1, len(normalized)) or normalized[pos] == " "
    ]


def _remove_overlaps(matches: set[_NoticeMatch]) -> list[_NoticeMatch]:
    selected, covered = [], set()
    for match in sorted(matches):
        positions = {(match.notice, pos) for pos in range(match.start, match.end)}
        if not match.edits or covered.isdisjoint(positions):
            selected.append(match)
            covered |= positions
    return sorted(selected, key=lambda match: (match.start, match.notice))
