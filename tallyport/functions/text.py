"""SQL expressions for cleaning and validating strings."""


def trim_to_null(text: str) -> str:
    """Trim leading and trailing spaces; null if the result is empty."""
    return f"nullif(trim({text}), '')"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches. Unlike ``$``, this rejects a trailing newline."""
    return rf"coalesce({text} RLIKE r'\A(?:{pattern})\z', false)"


def has_digits(text: str, min_digits: int, max_digits: int | None = None) -> str:
    """Check whether ``text`` is exactly ``min_digits`` (or up to ``max_digits``) ASCII digits."""
    return matches(text, f"[0-9]{{{min_digits},{max_digits or min_digits}}}")


def split_words(text: str) -> str:
    """Tokenize ``text`` into lowercase runs of Unicode letters and ASCII digits."""
    return rf"regexp_extract_all(lower({text}), r'[\p{{L}}0-9]+', 0)"


def clean_label(text: str, max_length: int) -> str:
    """Collapse whitespace and truncate to ``max_length``; null becomes an empty string."""
    return rf"left(trim(regexp_replace(coalesce({text}, ''), r'(?U)\s+', ' ')), {max_length})"


def sanitize_note(text: str) -> str:
    """Sanitize a note so that it fits in one cell of a pipe-delimited table."""
    return clean_label(f"replace({text}, '|', '/')", 250)


def slugify(text: str) -> str:
    """Convert ``text`` to a file name of lowercase letters, digits and underscores."""
    return f"left(btrim(regexp_replace(lower({text}), '[^a-z0-9]+', '_'), '_'), 120)"


def mask_access_keys(text: str) -> str:
    """Redact the value of every ``subscription-key`` parameter in ``text``."""
    return f"regexp_replace({text}, 'subscription-key=[^&]+', 'subscription-key=***')"


def parse_boolean(text: str) -> str:
    """Parse ``True`` or ``False`` case-insensitively; any other value becomes null."""
    is_true = matches(text, "(?i)true")
    is_false = matches(text, "(?i)false")
    return f"CASE WHEN {is_true} THEN true WHEN {is_false} THEN false END"


def is_affirmative(text: str) -> str:
    """Check whether ``text`` is a common success marker, such as ``true``, ``yes`` or ``ok``."""
    return matches(f"trim({text})", "(?i)true|1|yes|y|ok|✅")
