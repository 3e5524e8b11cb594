"""Normalize SQL statements so that executions of the same statement can be grouped."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace

from spokehouse.functions.columns import ColumnOrName

# All quantifiers are possessive, so matching takes linear time and constant stack space.
_STRING = r"'(?:[^'\\]++|\\.|'')*+'?+|\$\$(?:[^$]++|\$(?!\$))*+(?:\$\$)?+"
_QUOTED_IDENTIFIER = r'"[^"]*+"?+'
_COMMENT = r"--[^\n]*+|/\*(?:[^*]++|\*(?!/))*+(?:\*/)?+"
_WORD = r"[\p{L}_][\p{L}\p{N}_$]*+|\$\d++"
_STAGE, _PATH = r"@[\w.~%]++", r"[^\s,;)]*+"
_IDENTIFIER = f"{_WORD}|{_QUOTED_IDENTIFIER}|{_STAGE}/{_PATH}"
_NUMBER = r"0x\p{XDigit}++|(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+"
_LITERAL = rf"{_STRING}|{_NUMBER}|(?:true|false)(?![\p{{L}}\p{{N}}_$])"

# Patterns and their replacements, applied in this order to the lower-cased text.
_REWRITES = (
    # Strip comments, ignoring comment markers inside strings and quoted identifiers.
    (rf"(?s)({_STRING}|{_QUOTED_IDENTIFIER})|{_COMMENT}", "$1 "),
    # Replace each literal with a placeholder. Skip identifiers, including any digits in them.
    (rf"(?s)\G((?:(?!{_LITERAL})(?:{_IDENTIFIER}|.))*+)(?:{_LITERAL})", "$1 ? "),
    # Replace file paths within a stage with a placeholder.
    (rf"({_STAGE})/{_PATH}", "$1/?"),
    # Separate tokens with a single space, except around dots and just inside parentheses.
    (r"[<>!]=|<>|=>|\|\||::|[-+*/%=<>(),;]", " $0 "),
    (r"\s++", " "),
    (r"\A | (?=[,.)])|(?<=[.(]) |[ ;]++\z", ""),
    # Collapse signed numbers and IN lists of literals into a single placeholder.
    (r"(?<=[=<>,] |\()[-+] \?", "?"),
    (r"(?<=\bin \()\?(?:, \?)++(?=\))", "?"),
)


def normalize_sql(text: ColumnOrName) -> Column:
    """Lowercase SQL, normalize whitespace, strip comments and replace literals with ``?``."""
    normalized = lower(text)
    for pattern, replacement in _REWRITES:
        normalized = regexp_replace(normalized, pattern, replacement)
    return normalized
