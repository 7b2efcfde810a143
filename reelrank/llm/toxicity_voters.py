"""Lexicon and regex labelling functions (voters) for toxicity. Any of them may be noisy."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from reelrank.llm.documents import make_text_udf
from reelrank.llm.terms import count_terms
from reelrank.llm.words import hash_strings, split_letters

# Abusive words by category and language.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb imbecile cretin dimwit",
    "contempt": "loser losers pathetic worthless useless clown clowns coward freak jerk creep",
    "disgust": "disgusting scum scumbag trash filth filthy vermin parasite subhuman degenerate",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch dickhead wanker prick",
    "german": "arschloch dummkopf vollidiot trottel abschaum mistkerl wichser schlampe versager",
    "french": "connard connasse salaud salope abruti crétin imbécile ordure enculé minable",
    "spanish": "idiota estúpido estúpida imbécil gilipollas cabrón pendejo escoria mierda",
}
# RE2 patterns, matched against the raw text.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so |just )?(?:an? )?(?:\w+ )?"
    r"(?:idiot|moron|fool|loser|joke|disgrace|pig|waste)\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will| am going to| are going to) "
    r"(?:kill|hurt|beat|destroy|find) you\b",
    "death_wish": r"(?i)\b(?:kill yourself|go die|drop dead|hope you die|deserves? to die)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody (?:likes|wants) you)\b",
    "hatred": r"(?i)\b(?:i|we) (?:hate|despise) (?:you|them|people like)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[1!]d[i1][o0]t|m0r[o0]n)",
    "shouting": r"\b(?:[A-Z]{2,}[ ,]+){0,3}YOUR?[ ,]+(?:[A-Z]{2,}[ ,]+)*[A-Z]{2,}!",
}
_MAX_VOTERS = 63
_DENSE_SHARE = 0.01


@dataclass(frozen=True)
class Voters:
    """One voter per lexicon and per pattern, plus two for the count and density of all lexicon hits.

    A lexicon is an array of term hashes.
    """

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    def __post_init__(self) -> None:
        if len(self.names) > _MAX_VOTERS:
            raise ValueError(f"at most {_MAX_VOTERS} voters fit in a ballot")

    @classmethod
    def of(
        cls,
        lexicons: Mapping[str, str] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
    ) -> "Voters":
        """Build voters from patterns and from lexicons of space-separated lowercase words."""
        hashed_lexicons = {
            name: hash_strings(pa.array(words.split(), pa.string()))
            for name, words in lexicons.items()
        }
        return cls(hashed_lexicons, dict(patterns))

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, "repeated", "dense", *self.patterns]

    def ballot(self, text: Column | str) -> Column:
        """Return a column of vote bitmasks by applying :meth:`ballots` as a UDF."""
        return make_text_udf(self.ballots, "BIGINT")(text)

    def ballots(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask of votes for each text, with bits in the order of :attr:`names`."""
        words = split_letters(texts)
        all_terms = np.concatenate([np.empty(0, np.uint64), *self.lexicons.values()])
        vocabulary = pd.Index(np.unique(all_terms))
        counts = count_terms(words, vocabulary)
        hits = counts @ np.ones(len(vocabulary))
        votes = [
            *(counts @ vocabulary.isin(terms) > 0 for terms in self.lexicons.values()),
            hits > 1,
            hits > _DENSE_SHARE * words.counts,
            *(
                np.asarray(pc.match_substring_regex(texts, pattern))
                for pattern in self.patterns.values()
            ),
        ]
        return pa.array(
            sum(vote.astype(np.int64) << bit for bit, vote in enumerate(votes))
        )

    def votes(self, bitmasks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary matrix with one column per voter."""
        return (bitmasks[:, None] >> np.arange(len(self.names))) & 1
