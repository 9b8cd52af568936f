"""Dense, document-level features for toxicity classification."""

import re
from functools import cache

import numpy as np
import pyarrow as pa

from baleyard.llm.words import LETTERS_AND_DIGITS, Lists, TokenizedTexts, fast_isin

# Common abusive words in English, German, French and Spanish. Training adds a lexicon mined from the labels.
LEXICONS = {
    "insult": """
        clown clowns coward creep cretin degenerate disgusting dumb fool fools freak garbage idiot idiotic
        idiots imbecile jerk liar loser losers moron moronic morons pathetic scum scumbag stupid trash ugly
        useless vermin vile worthless
        abschaum depp dumm dummkopf trottel versager vollidiot widerlich
        abruti crétin débile imbécile minable ordure
        asqueroso basura escoria estúpido idiota imbécil inútil tonto
        """,
    "profanity": """
        arse asshole bastard bitch bollocks bullshit crap damn dick dickhead fuck fucked fucker fucking piss
        prick shit shitty wanker
        arsch arschloch scheiße verdammt wichser
        connard connasse merde putain salaud
        cabrón gilipollas joder mierda pendejo puta
        """,
    "threat": """
        choke destroy hurt kill lynch murder punch shoot slap stab strangle
        erschießen töten umbringen
        crever frapper tuer
        matar mataré muérete
        """,
}
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    du dich dir dein deine euch
    tu toi ton vous votre
    tú tus usted ustedes vosotros
    """

# Leetspeak substitutions used to evade word filters.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_PROXIMITY_WINDOW = 4
_STEM_BYTES = range(4, 9)

_LOWER, _UPPER, _LOUD, _MASK = 1, 2, 4, 8
_CHAR_CLASS_PATTERNS = {
    _LOWER: rb"[a-z]",
    _UPPER: rb"[A-Z]",
    _LOUD: rb"[!?]",
    _MASK: rb"[0-9@$*#!]",
}
_CHAR_CLASS_TABLE = bytes(
    sum(k for k, p in _CHAR_CLASS_PATTERNS.items() if re.match(p, bytes([byte])))
    for byte in range(256)
)


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, LETTERS_AND_DIGITS, lower=True)


def terms(tokens: TokenizedTexts) -> list[np.ndarray]:
    """Return each word's lookup keys for the mined lexicon: its hash and stems. Missing stems are zero."""
    return [
        tokens.hashes.values,
        *(tokens.prefixes(n) * (tokens.lengths >= n) for n in _STEM_BYTES),
    ]


def features(texts: pa.Array, mined_terms: np.ndarray) -> dict[str, np.ndarray]:
    """Compute every feature for each text. ``mined_terms`` holds the ``terms`` of the mined lexicon."""
    tokens = tokenize_lowercase(texts)
    n_words = np.maximum(tokens.hashes.sizes, 1)
    hits = {
        name: fast_isin(tokens.hashes.values, _hash_words(lexicon))
        for name, lexicon in LEXICONS.items()
    }
    n_lexicon_hits = tokens.per_word(np.any(list(hits.values()), axis=0)).sums()
    hits["mined"] = np.any(
        [fast_isin(term, mined_terms) for term in terms(tokens)], axis=0
    )
    is_abusive = np.any(list(hits.values()), axis=0)
    is_second_person = fast_isin(tokens.hashes.values, _hash_words(SECOND_PERSON))

    counts = {
        name: tokens.per_word(mask).sums()
        for name, mask in {"abusive": is_abusive, **hits}.items()
    }
    distances = _nearest_target_distances(tokens.per_word(is_abusive), is_second_person)
    counts["aimed"] = Lists(
        distances.values <= _PROXIMITY_WINDOW, distances.bounds
    ).sums()
    counts["disguised"] = np.maximum(_count_obfuscated_terms(texts) - n_lexicon_hits, 0)
    style_counts = _style_counts(tokens)
    n_capitals = style_counts.pop("capitals")
    n_letters = style_counts.pop("letters")
    rate_numerators = {
        **counts,
        "second_person": tokens.per_word(is_second_person).sums(),
        **style_counts,
    }
    return {
        **{f"{name}_count": count for name, count in counts.items()},
        **{f"{name}_rate": count / n_words for name, count in rate_numerators.items()},
        "proximity": np.bincount(
            distances.owners, 1 / (1 + distances.values), len(texts)
        )
        / n_words,
        "capitals_rate": n_capitals / np.maximum(n_letters, 1),
        "log_words": np.log(n_words),
    }


def build_feature_matrix(texts: pa.Array, mined_terms: np.ndarray) -> np.ndarray:
    return np.column_stack(list(features(texts, mined_terms).values()))


@cache
def _hash_words(listed: str) -> np.ndarray:
    return tokenize_lowercase(pa.array([listed])).hashes.values


def _count_obfuscated_terms(texts: pa.Array) -> np.ndarray:
    hashes = TokenizedTexts(
        texts, LETTERS_AND_DIGITS, lower=True, respell=_LEETSPEAK_TABLE
    ).hashes
    return Lists(
        fast_isin(hashes.values, _hash_words(" ".join(LEXICONS.values()))),
        hashes.bounds,
    ).sums()


def _nearest_target_distances(source_mask: Lists, target_mask: np.ndarray) -> Lists:
    """Return each source word's distance in words to the nearest target in its text, or infinity if none."""
    sources = Lists(np.arange(len(target_mask)), source_mask.bounds).where(
        source_mask.values
    )
    target_positions = np.concatenate(
        [[-np.inf], np.flatnonzero(target_mask), [np.inf]]
    )
    next_idx = np.searchsorted(target_positions, sources.values)
    prev_pos = target_positions[next_idx - 1]
    next_pos = target_positions[next_idx]
    prev_dist = np.where(
        prev_pos >= source_mask.bounds[sources.owners],
        sources.values - prev_pos,
        np.inf,
    )
    next_dist = np.where(
        next_pos < source_mask.bounds[sources.owners + 1],
        next_pos - sources.values,
        np.inf,
    )
    return Lists(np.minimum(prev_dist, next_dist), sources.bounds)


def _style_counts(tokens: TokenizedTexts) -> dict[str, np.ndarray]:
    """Count character-level style patterns per text, using a three-byte sliding window."""
    classes = np.frombuffer(tokens.original.translate(_CHAR_CLASS_TABLE), np.uint8)
    letter, upper, emphasis, mask_char = (
        (classes & flag) > 0 for flag in (_LOWER | _UPPER, _UPPER, _LOUD, _MASK)
    )
    same_as_prev = tokens.bytes[1:] == tokens.bytes[:-1]
    style_masks = {
        "letters": letter[1:-1],
        "capitals": upper[1:-1],
        "shouting": upper[:-2] & upper[1:-1] & upper[2:],
        "exclaiming": emphasis[1:-1],
        "piled_marks": emphasis[:-2] & emphasis[1:-1],
        "masked_letters": letter[:-2] & mask_char[1:-1] & letter[2:],
        "stretched_letters": letter[1:-1] & same_as_prev[:-1] & same_as_prev[1:],
    }
    return {
        name: np.add.reduceat(mask, tokens.text_bounds[:-1] - 1, dtype=np.int32)
        for name, mask in style_masks.items()
    }
