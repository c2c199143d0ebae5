"""Canonicalise licence text so that differently formatted copies compare equal.

Canonicalisation folds case, strips punctuation, whitespace, list markers and copyright notices, and normalises
spelling variants. All other words are kept, since any of them may change the licence terms.
"""

import hashlib
import re
import unicodedata
from itertools import accumulate
from typing import NamedTuple, Self

# Maps variants that are equivalent in a licence to their canonical spelling.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Keywords that signal licence terms and therefore mark the end of a copyright holder's name.
LEGAL_WORDS = r"""
    all are be commercial\w* confidential distributed do except for forbidden is licen[cs]\w* may must no non\w*cial
    non not only permi\w+ prohibited proprietary released restricted rights shall spdx this to under use with
    without you
""".split()

RESERVATION = b"allrightsreserved"

# Keep dots between digits and a trailing plus so that versions 1.0, 10 and 1.0+ remain distinct.
_WORD = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*(?:(?<=\d)\+)?")
# Rewrapping can move list markers mid-line, where only alphabetic ones are distinguishable from meaningful numbers.
_LIST_MARKER = re.compile(
    r"^\W*+\d{1,2}[.)]\s|(?<![^\s(])(?:[a-z]|[ivx]{2,4})[.)](?!\S)"
)

# A notice is a copyright sign, any years, a name (up to the sentence end or a legal keyword) and an optional address.
_YEAR = r"(?:\d{4}|19yy|[\[<{](?:year|yyyy))"
_SIGN = rf"copyright\s*+(?:\(c\)|©|[:,]?(?=\s*{_YEAR}))|©|\(c\)(?=\s*{_YEAR})"
_NAME_PART = rf"\s*+(?!\W*+(?:{'|'.join(LEGAL_WORDS)})\b)\S++"
_COPYRIGHT = re.compile(
    rf"(?:{_SIGN})(?:{_NAME_PART}(?<![^\s.]{{2}}[.;!]))*+(?:{_NAME_PART})?(?:\s*<\S+>)?"
)


def canonical_line(line: str) -> bytes:
    """Concatenate a line's normalised words, removing any copyright notice but keeping the text around it."""
    line = unicodedata.normalize("NFKC", line).casefold().replace("&", " and ")
    if "copyright" in line or "©" in line or "(c)" in line:
        line = _COPYRIGHT.sub(" ", line)
    words = _WORD.findall(_LIST_MARKER.sub("", line))
    return "".join(map(SPELLINGS.get, words, words)).encode()


def digest(canonical_text: bytes) -> bytes | None:
    """Return the first 128 bits of the canonical text's SHA-256, or None if the text is empty."""
    return hashlib.sha256(canonical_text).digest()[:16] if canonical_text else None


class CanonicalText(NamedTuple):
    """Canonical text with line offsets: zero-based line i is `wording[bounds[i]:bounds[i + 1]]`.

    "All rights reserved" is an optional part of copyright notices, so it is removed and its lines listed in `reserving`.
    """

    wording: bytes
    bounds: list[int]
    reserving: list[int]

    @classmethod
    def of(cls, text: str) -> Self:
        lines = [canonical_line(line) for line in text.split("\n")]
        reservation_indices = [
            index for index, line in enumerate(lines) if RESERVATION in line
        ]
        for index in reservation_indices:
            lines[index] = lines[index].replace(RESERVATION, b"")
        return cls(
            b"".join(lines),
            list(accumulate(map(len, lines), initial=0)),
            reservation_indices,
        )

    @property
    def entire(self) -> bytes:
        """The canonical text, or `RESERVATION` if "All rights reserved" was its only content."""
        return self.wording or (RESERVATION if self.reserving else b"")
