"""Cheap, noisy labelling functions (voters) for toxicity, based on word or stem lexicons and regex patterns."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickertalk.llm.batches import (
    TokenizedTexts,
    fill_null_texts,
    hash_strings,
    splitmix64,
    offsets,
    owners,
    expand_ranges,
    run_starts,
    segment_sums,
    split_words,
)

CLEAN, TOXIC = range(2)

# Prefix length that words are truncated to in each view; None keeps the whole word.
TERM_VIEWS = {"word": None, "stem4": 4, "stem5": 5, "stem6": 6, "stem7": 7}

# Minimum ratio of a mined term's frequency in toxic texts to its frequency in clean texts.
MIN_LIFT = 8.0

# English lexicons of abusive and polite words, and RE2 patterns for hostile language.
ABUSE_WORDS = {
    "insults": "idiot idiots moron morons imbecile cretin dumbass fool jerk clown loser losers freak creep coward",
    "belittling": "stupid dumb idiotic moronic brainless pathetic worthless useless incompetent ugly",
    "disgust": "disgusting vile filthy revolting repulsive scum scumbag trash garbage vermin subhuman",
    "profanity": "fuck fucking fucked fucker shit shitty bullshit crap bitch bastard asshole prick",
}
COURTESY_WORDS = "thanks thank please kindly welcome appreciate grateful sorry congratulations regards"
HOSTILITY_PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |just )?an? (?:\w+ )?(?:idiot|moron|fool|loser|disgrace|joke)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself|(?:hope you|you should) die)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|screw you|nobody (?:likes|wants) you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"\b[A-Z]{2,} [A-Z]{2,} [A-Z]{2,}!!",
}


class Terms(NamedTuple):
    """Texts and their lowercase alphanumeric tokens (`words`). `hashes[view]` holds one hash per vocabulary word."""

    texts: pa.Array
    words: TokenizedTexts
    hashes: dict[str, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        tokens = split_words(texts)
        subtokens = split_words(
            pc.utf8_lower(
                pc.replace_substring_regex(tokens.vocabulary, r"[^\pL\pM\pN]+", " ")
            )
        )
        sizes = np.diff(subtokens.bounds)[tokens.codes]
        codes = subtokens.codes[expand_ranges(subtokens.bounds[tokens.codes], sizes)]
        hashes = {}
        for salt, (view, length) in enumerate(TERM_VIEWS.items()):
            prefixes = pc.utf8_slice_codeunits(
                subtokens.vocabulary, 0, length
            ).dictionary_encode()
            hashes[view] = splitmix64(hash_strings(prefixes.dictionary) + salt)[
                prefixes.indices.to_numpy()
            ]
        return cls(
            fill_null_texts(texts),
            TokenizedTexts(subtokens.vocabulary, codes, offsets(sizes)[tokens.bounds]),
            hashes,
        )

    def tally(self, view: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, term hash and term count for each distinct (text, term) pair."""
        term_hashes, codes = np.unique(self.hashes[view], return_inverse=True)
        keys = np.sort(owners(self.words.bounds) << 32 | codes[self.words.codes])
        starts = run_starts(keys)
        return (
            keys[starts] >> 32,
            term_hashes[keys[starts] & 0xFFFFFFFF],
            np.diff(starts, append=len(keys)),
        )


@dataclass(frozen=True, eq=False)
class LexiconVoter:
    """Fires if at least `min_hits` words, and at least `min_share` of the text's words, match the sorted `hashes`."""

    name: str
    hashes: np.ndarray
    view: str = "word"
    side: int = TOXIC
    min_hits: int = 1
    min_share: float = 0.0

    @classmethod
    def of(cls, name: str, words: str, view: str = "word", **options) -> Self:
        """Build a lexicon voter from a string of words."""
        return cls(
            name, np.unique(Terms.of(pa.array([words])).hashes[view]), view, **options
        )

    def fires(self, terms: Terms) -> np.ndarray:
        vocab_hashes = terms.hashes[self.view]
        words = terms.words
        in_lexicon = np.searchsorted(
            self.hashes, vocab_hashes, side="right"
        ) - np.searchsorted(self.hashes, vocab_hashes)
        hits = segment_sums(in_lexicon[words.codes], words.bounds)
        return (hits >= self.min_hits) & (
            hits >= self.min_share * np.diff(words.bounds)
        )


@dataclass(frozen=True)
class PatternVoter:
    """Fires if an RE2 expression matches anywhere in the text."""

    name: str
    expression: str
    side: int = TOXIC

    def fires(self, terms: Terms) -> np.ndarray:
        return pc.match_substring_regex(terms.texts, self.expression).to_numpy(False)


Voter = LexiconVoter | PatternVoter


def builtin_voters() -> list[Voter]:
    """Return the built-in voters, which only support English."""
    lexicon_voters = [
        LexiconVoter.of(name, words) for name, words in ABUSE_WORDS.items()
    ]
    pattern_voters = [
        PatternVoter(name, expression)
        for name, expression in HOSTILITY_PATTERNS.items()
    ]
    repeated_abuse = LexiconVoter.of(
        "repeated_abuse", " ".join(ABUSE_WORDS.values()), min_hits=2, min_share=0.005
    )
    return [
        *lexicon_voters,
        repeated_abuse,
        *pattern_voters,
        LexiconVoter.of("courtesy", COURTESY_WORDS, side=CLEAN),
    ]


def mine_lexicon_voters(
    labelled_batches: Iterable[tuple[Terms, np.ndarray]],
) -> Iterator[LexiconVoter]:
    """Mine lexicons of toxic terms from batches of labelled texts in any language.

    Each view yields a `sure` lexicon, with a likelihood ratio threshold that no term is likely to reach by chance,
    and a broader `likely` lexicon that requires two matches.
    """
    hashes_by_view = {view: ([], []) for view in TERM_VIEWS}
    for terms, labels in labelled_batches:
        for view, hashes_by_label in hashes_by_view.items():
            doc_idx, hashes, _ = terms.tally(view)
            for label, chunks in enumerate(hashes_by_label):
                chunks.append(hashes[labels[doc_idx] == label])
    for view, hashes_by_label in hashes_by_view.items():
        clean, toxic = (
            np.sort(np.concatenate([np.zeros(0, np.uint64), *chunks]))
            for chunks in hashes_by_label
        )
        if len(clean) and len(toxic):
            hashes, llr = _log_likelihood_ratios(toxic, clean)
            chance_llr = math.log(len(hashes) + 1)
            yield LexiconVoter(
                f"sure_{view}", hashes[llr > chance_llr + 2], view, min_share=0.002
            )
            yield LexiconVoter(
                f"likely_{view}",
                hashes[llr > 0.7 * chance_llr],
                view,
                min_hits=2,
                min_share=0.008,
            )


def votes(voters: Sequence[Voter], texts: pa.Array) -> np.ndarray:
    """Return a boolean vote matrix with one row per text and one column per voter."""
    terms = Terms.of(texts)
    return np.column_stack([voter.fires(terms) for voter in voters])


def _log_likelihood_ratios(
    toxic: np.ndarray, clean: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `toxic` hashes and their log-likelihood ratios (0 below `MIN_LIFT`), given sorted inputs."""
    hashes, toxic_counts = np.unique(toxic, return_counts=True)
    clean_counts = np.searchsorted(clean, hashes, side="right") - np.searchsorted(
        clean, hashes
    )
    expected = len(toxic) / (len(toxic) + len(clean))
    observed = toxic_counts / (toxic_counts + clean_counts)
    llr = toxic_counts * np.log(observed / expected) + clean_counts * np.log(
        np.maximum(1 - observed, 1e-12) / (1 - expected)
    )
    return hashes, np.where(
        toxic_counts * len(clean) >= MIN_LIFT * clean_counts * len(toxic), llr, 0
    )
