"""Language detection as Column expressions (no Python in the tasks).

Each text is tokenised into lower-case letter runs. Every supported language scores the number of
its common function words among the tokens, plus half a point per letter that is typical of it;
kana or kanji make a text Japanese. The best score wins; on a tie the language listed first wins.
Blank text, or text where no language scores, detects as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common function words per ISO 639-1 language code.
STOPWORDS: dict[str, tuple[str, ...]] = {
    "pt": ("o", "a", "os", "as", "um", "uma", "de", "do", "da", "dos", "das", "em", "no", "na", "que", "não",
           "com", "para", "por", "seu", "sua", "e", "é", "mas", "ao"),
    "en": ("the", "a", "an", "of", "and", "to", "in", "is", "his", "her", "their", "with", "for", "that", "as",
           "on", "by", "from", "it", "at", "was"),
    "es": ("el", "la", "los", "las", "un", "una", "de", "del", "que", "y", "en", "por", "con", "para", "su",
           "es", "al", "lo"),
    "fr": ("le", "la", "les", "un", "une", "des", "du", "de", "et", "en", "est", "dans", "pour", "sur", "au",
           "aux", "que", "qui"),
    "de": ("der", "die", "das", "und", "ist", "zu", "von", "im", "mit", "auf", "den", "dem", "ein", "eine",
           "nicht", "sich", "für"),
    "it": ("il", "lo", "la", "gli", "le", "di", "del", "della", "che", "per", "e", "un", "una", "con", "non",
           "nel", "è"),
    "ja": ("no", "ni", "wo", "wa", "ga", "de", "mo", "to", "kara", "made", "yori"),
}

# Letters that are typical of one language among those supported.
MARKER_LETTERS: dict[str, str] = {
    "pt": "ãõ",
    "es": "ñ",
    "fr": "èëœ",
    "de": "ßäöü",
}

_JAPANESE_SCRIPT = "[\\\\p{InHiragana}\\\\p{InKatakana}\\\\p{InCJKUnifiedIdeographs}]"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tokens_sql(text: str) -> str:
    """SQL: lower-case runs of letters of ``text``, in order."""
    return f"filter(split(trim(regexp_replace(lower({text}), '[^\\\\p{{L}}\\\\p{{M}}]+', ' ')), ' '), w -> w != '')"


def _bind(value: str, name: str, body: str) -> str:
    """SQL: ``body`` with ``name`` bound to ``value``, which is evaluated once per row."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def scores_sql(toks: str, low: str, text: str) -> str:
    """SQL: array of ``struct(score, code)`` for every supported language, in listing order, from the
    token array ``toks``, the lower-case text ``low`` and the original ``text``."""
    entries = []
    for code, words in STOPWORDS.items():
        score = f"CAST(size(filter({toks}, w -> w IN ({', '.join(_sql_text(w) for w in words)}))) AS DOUBLE)"
        if code in MARKER_LETTERS:
            letters = MARKER_LETTERS[code]
            score += f" + 0.5 * (length({low}) - length(regexp_replace({low}, '[{letters}]', '')))"
        if code == "ja":
            score += f" + 2.0 * (length({text}) - length(regexp_replace({text}, '{_JAPANESE_SCRIPT}', '')))"
        entries.append(f"named_struct('score', {score}, 'code', {_sql_text(code)})")
    return f"array({', '.join(entries)})"


def detect_sql(text: str) -> str:
    """SQL: detected ISO 639-1 code of ``text``, or NULL when blank or no language scores.

    Tokens, the lower-cased text and the best score are each bound once per row.
    """
    best = (
        f"aggregate({scores_sql('v.toks', 'v.low', 'v.t')}, named_struct('score', CAST(0.0 AS DOUBLE), 'code', CAST(NULL AS STRING)), "
        "(acc, x) -> CASE WHEN x.score > acc.score THEN x ELSE acc END)"
    )
    inputs = f"named_struct('t', {text}, 'low', lower({text}), 'toks', {tokens_sql(text)})"
    pick = _bind(best, "b", "CASE WHEN b.score > 0 THEN b.code END")
    return f"(CASE WHEN {text} IS NOT NULL AND trim({text}) != '' THEN {_bind(inputs, 'v', pick)} END)"


def detect_language(text: str) -> Column:
    """Detected ISO 639-1 code of the column named ``text``, or NULL."""
    return F.expr(detect_sql(text))


def detected_as(text: str, code: str) -> Column:
    """Never-NULL flag: the column named ``text`` detects as ``code``."""
    return F.expr(f"coalesce({detect_sql(text)} = {_sql_text(code)}, false)")
