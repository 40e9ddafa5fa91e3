"""High-confidence secret patterns and synthetic training examples for the secret tagger.

The corpus has no labelled secrets, so each example is a corpus snippet labelled by the patterns
and injected with random credentials and hard negatives.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator

# Maps each kind to a regex whose last group captures the secret, and that group's minimum length.
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

Span = tuple[str, int, int]

_ALPHANUMERIC = string.ascii_letters + string.digits
# Service-specific token prefixes, and cue phrases that introduce a credential.
_PREFIXES = (
    "ghp_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "eyJ",
    "",
)
_CUE_TEMPLATES = (
    "password={}",
    "passwd: {}",
    "pwd={}",
    "passphrase: '{}'",
    "my password is {}",
    "secret = '{}'",
    "SECRET_KEY={}",
    'token = "{}"',
    "Authorization: Bearer {}",
    '"api_key": "{}"',
    "access_key: {}",
    "credentials={}",
    "db://admin:{}@host",
)
# Harmless text that resembles a credential; # stands for a digit and ~ for a letter.
_HARD_NEGATIVE_TEMPLATES = (
    "###.##.#.###",
    "+# (###) ###-####",
    "################",
    "####-##-##T##:##:##Z",
    "version #.##.#",
    "~~~~~.##@~~~~#.example.org",
    "~~~~~~##@example.com",
    "https://example.org/~~~~~~/#####?page=#&ref=~~~",
    "~~~~~ = ####",
    "~~~~~~: ~~~~~~~~",
    '~~~~="~~~~~~~"',
    "~~~~~_~~~~(~~#, ~~~##)",
    "getDefault~~~~Value",
    "the password is required",
    "a secret ~~~~~~~",
    "token ~~~~~~~~",
)


def _iter_base_matches(
    text: str, kinds: Iterable[str]
) -> Iterator[tuple[str, re.Match]]:
    """Yield each kind's leftmost, non-overlapping matches that meet its minimum secret length."""
    for kind in kinds:
        pattern, min_length = BASE_PATTERNS[kind]
        matches = re.finditer(pattern, text, re.ASCII)
        yield from (
            (kind, match)
            for match in matches
            if len(match[match.lastindex]) >= min_length
        )


def find_base_spans(text: str, kinds: Iterable[str] = BASE_PATTERNS) -> list[Span]:
    """Return the span of each full match. Assignment spans start at the keyword."""
    return [(kind, *match.span()) for kind, match in _iter_base_matches(text, kinds)]


def _random_text(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_credential(rng: random.Random) -> tuple[str, str, str]:
    """Generate a random secret with its context. Short secrets need a cue to be identifiable."""
    if rng.random() < 0.4:
        alphabet = rng.choice(
            [_ALPHANUMERIC, string.ascii_lowercase + string.digits * 2]
        )
        cue = rng.choice(_CUE_TEMPLATES)
        secret = _random_text(rng, alphabet, 8, 20)
    else:
        parts = [
            _random_text(rng, _ALPHANUMERIC, 16, 48)
            for _ in range(rng.choice([1, 1, 2, 3]))
        ]
        cue = rng.choice([rng.choice(_CUE_TEMPLATES), "{}"])
        secret = rng.choice(_PREFIXES) + rng.choice(".-/+").join(parts)
    before, after = cue.split("{}")
    return before, secret, after


def _random_hard_negative(rng: random.Random) -> str:
    alphabets = {"#": string.digits, "~": string.ascii_lowercase}
    return "".join(
        rng.choice(alphabets.get(char, char))
        for char in rng.choice(_HARD_NEGATIVE_TEMPLATES)
    )


def generate_example(snippet: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Inject a secret and a hard negative, each with probability 0.5, and return (text, spans)."""
    words = snippet.split(" ")
    if rng.random() < 0.5:
        words.insert(rng.randint(0, len(words)), _random_hard_negative(rng))
    injected_spans = []
    if rng.random() < 0.5:
        position, (before, secret, after) = rng.randint(
            0, len(words)
        ), _random_credential(rng)
        start = len(" ".join([*words[:position], before]))
        words.insert(position, before + secret + after)
        injected_spans.append(("planted", start, start + len(secret)))
    text = " ".join(words)
    # As with injected secrets, label only the secret so the tagger does not learn to tag its cue.
    matches = _iter_base_matches(text, BASE_PATTERNS)
    return (
        text,
        [(kind, *match.span(match.lastindex)) for kind, match in matches]
        + injected_spans,
    )
