"""String parsing and formatting: null tokens, numbers, booleans and column names."""

from weirhouse.functions.sql import literal, literal_list

# Strings that are treated as null when they match an entire field.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's built-in casts are too permissive: they parse the codes "4d" and "12F" as numbers and "no" as a boolean.
_INTEGER_PATTERN = literal(r"^ *[+-]?\d+ *\z")
_NUMBER_PATTERN = literal(r"^ *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z")
_BOOLEAN_PATTERN = literal(r"^(?i:true|false)\z")
_UNSAFE_NAME_CHARS_PATTERN = literal(r"[^\p{L}\p{N}_]+")

STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"
"""Options for ``from_json`` that accept only standard JSON and store corrupt records in the ``misfit`` field."""


def nullify_null_tokens(value: str) -> str:
    """Replace any of the ``NULL_TOKENS`` with null."""
    return f"CASE WHEN {value} NOT IN ({literal_list(NULL_TOKENS)}) THEN {value} END"


def parse_integer(value: str) -> str:
    """Parse a string as a 64-bit integer, or return null if invalid."""
    return f"CASE WHEN {value} RLIKE {_INTEGER_PATTERN} THEN try_cast({value} AS BIGINT) END"


def number(value: str) -> str:
    """Parse a string as a finite double, or return null if invalid."""
    # Modulo infinity leaves finite values unchanged and maps overflows to NaN, so the string is parsed only once.
    return f"CASE WHEN {value} RLIKE {_NUMBER_PATTERN} THEN nanvl(try_cast({value} AS DOUBLE) % double('infinity'), NULL) END"


def boolean(value: str) -> str:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean, or return null for anything else."""
    return f"CASE WHEN {value} RLIKE {_BOOLEAN_PATTERN} THEN try_cast({value} AS BOOLEAN) END"


def is_json(value: str) -> str:
    """Check whether the string is exactly one valid JSON value. Duplicate keys are allowed."""
    json_array = f"concat('[', {value}, ',null]')"
    parsed = f"""from_json(concat('{{"items":', {json_array}, '}}'), 'absent int, misfit string', {STRICT_JSON_OPTIONS})"""
    return f"({parsed}.misfit IS NULL AND json_array_length({json_array}) = 2)"


def sanitize_column_name(name: str) -> str:
    """Replace each run of characters other than letters, digits and ``_`` with a single ``_``."""
    return f"regexp_replace({name}, {_UNSAFE_NAME_CHARS_PATTERN}, '_')"


def format_double(value: str) -> str:
    """Format a double as the shortest string that round-trips: ``10``, ``0.0001``, ``2.5e-05``, ``1e+15``."""
    magnitude = f"abs({value})"
    # Spark's cast uses scientific notation outside the range 0.001 to 1e7; casting through a decimal avoids that.
    in_plain_range = f"{value} = 0 OR ({magnitude} >= 1e-3 AND {magnitude} < 1e7)"
    plain = f"IF({in_plain_range}, string({value}), string(try_cast({value} AS DECIMAL(38, 22))))"
    # Java may print extra digits for very large or small numbers, so use the lowest precision that round-trips. The
    # lambdas also make Spark's codegen split a wide projection into small methods; the JVM never JIT-compiles a huge one.
    candidates = f"transform(array('%.14e', '%.15e', '%.16e'), form -> format_string(form, {value}))"
    scientific = f"get(filter({candidates}, spelling -> double(spelling) = {value}), 0)"
    return (
        f"IF({value} != 0 AND ({magnitude} < 1e-4 OR {magnitude} >= 1e15), regexp_replace({scientific}, '[.]?0*e', 'e'), "
        f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {plain})))"
    )
