"""Find candidate secrets in text with regex detectors."""

import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.char_cnn import Example

CHARACTERS_BEFORE, CHARACTERS_AFTER = 32, 12


@dataclass(frozen=True)
class Detector:
    """A regex detector whose pattern must behave identically in Python and RE2.

    The value is the last capture group, or the whole match if there are no groups. A match is
    accepted only if the ``requires`` regex is found in its value.
    """

    kind: str
    pattern: str
    requires: str = ""


# These matches always count as secrets, regardless of the classifier's score.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        requires=".{6}",
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)
# High-recall patterns; the classifier filters out their false positives.
LOOSE_DETECTORS = (
    Detector(
        "private_key", r"PRIVATE KEY-----\s*([A-Za-z0-9+/=][A-Za-z0-9+/=\r\n]{39,})"
    ),
    Detector("url_password", r"://[^\s:/@]{1,64}:([^\s/@]{4,})@"),
    Detector("authorization", r"(?:Bearer|Basic) +([A-Za-z0-9+/_.=~$<>{}-]{8,})"),
    Detector(
        "setting",
        r"""(?i:key|pass|pwd|phrase|auth|credentials?|word|secret|token)["']? *(?:=>|:=|[:=]) *"""
        r"""["']?([^\s"',;]{8,})""",
        requires="[^A-Za-z.]|[a-z][A-Z]",
    ),
    Detector(
        "opaque",
        r"[A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{10,}){0,2}={0,2}",
        requires="[A-Za-z][0-9]|[0-9][A-Za-z]",
    ),
)
DETECTORS = (*BASE_DETECTORS, *LOOSE_DETECTORS)


class Candidate(NamedTuple):
    """A detector match. Positions are zero-based code point offsets with exclusive ends."""

    start: int
    detector: int
    end: int
    value_start: int
    value_end: int

    @property
    def is_base(self) -> bool:
        return self.detector < len(BASE_DETECTORS)

    def in_context(self, text: str) -> Example:
        return (
            text[max(self.value_start - CHARACTERS_BEFORE, 0) : self.value_start],
            text[self.value_start : self.value_end],
            text[self.value_end : self.value_end + CHARACTERS_AFTER],
        )


def find_candidates(texts: pa.Array) -> dict[int, tuple[str, list[Candidate]]]:
    """Map the index of each row with candidates to (text, candidates), in row order.

    Candidates are sorted by start offset, then detector. Each detector yields its leftmost
    non-overlapping matches. A vectorized prefilter selects the texts with a match, so only those
    are searched in Python.
    """
    candidates_by_row = defaultdict(list)
    for detector_index, detector in enumerate(DETECTORS):
        pattern = re.compile(detector.pattern, re.ASCII)
        required_pattern = re.compile(detector.requires)
        matching_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.pattern)
        )
        for row in matching_rows.to_pylist():
            for match in pattern.finditer(texts[row].as_py()):
                if required_pattern.search(match[pattern.groups]):
                    value_span = match.span(pattern.groups)
                    candidates_by_row[row].append(
                        Candidate(
                            match.start(), detector_index, match.end(), *value_span
                        )
                    )
    return {
        row: (texts[row].as_py(), _deduplicate_candidates(candidates_by_row[row]))
        for row in sorted(candidates_by_row)
    }


def _deduplicate_candidates(candidates: list[Candidate]) -> list[Candidate]:
    """Drop loose candidates whose value span is a duplicate or lies within a base candidate's."""
    deduplicated = []
    max_base_end = 0
    previous_span = None
    for candidate in sorted(
        candidates, key=lambda c: (c.value_start, -c.value_end, c.detector)
    ):
        value_span = candidate.value_start, candidate.value_end
        if candidate.is_base or (
            candidate.value_end > max_base_end and value_span != previous_span
        ):
            deduplicated.append(candidate)
        if candidate.is_base:
            max_base_end = max(max_base_end, candidate.value_end)
        previous_span = value_span
    return sorted(deduplicated)
