"""Quality rules, evaluated once and stored in a ledger of text metrics and failure bitmasks.

Policies are masks over the failure bits, so evaluating another policy or ablating a rule only
reads the ledger and never rescans the text.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from skytally.functions import named
from skytally.llm.corpus import WORD_CHARACTER
from skytally.session import scratch_folder

# Failure condition for each rule. Position determines a rule's bit, so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND n_dup_lines > 2",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "few_letters": "100 * n_letters < 80 * word_chars",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "too_long": "n_words > 100000",
}

# Rules enforced by each policy version. A version must not change once it is in use.
POLICIES = {
    1: ("too_short", "repetitive"),
    2: (
        "too_short",
        "repetitive",
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "mostly_capitals",
    ),
}
BASE_POLICY = 1
CURRENT_POLICY = 2

# Encode each word trigram as an integer: hash in the high bits, position in the low bits. Sorting
# makes duplicate trigrams adjacent, and only those that share a hash are then compared as text.
_HASHED_WINDOWS = """
    sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 32) | i))"""
_REPEAT_CANDIDATES = """
    sort_array(transform(
        filter(hashed, (window, i) ->
            shiftright(window ^ get(hashed, i - 1), 32) = 0
            OR shiftright(window ^ get(hashed, i + 1), 32) = 0),
        window -> struct(
            concat_ws(' ', words[{at}], words[{at} + 1], words[{at} + 2]) AS text, {at} AS at)))
    """.format(at=f"int(window & {2**31 - 1})")
_REPEATED_WORD_COUNT = """
    size(array_distinct(flatten(transform(
        filter(suspects, (suspect, i) ->
            suspect.text = get(suspects, i - 1).text OR suspect.text = get(suspects, i + 1).text),
        repeat -> array(repeat.at, repeat.at + 1, repeat.at + 2)))))"""


def write_ledger(docs_df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute metrics over each full text, evaluate all rules, and write and return the ledger.

    The ledger contains `doc_id`, the metrics, and a `failures` bitmask with one bit set per failed
    rule. It is written to the new directory `path`, by default under the shared directory. Every
    row of `docs_df` produces a ledger row, including duplicates and null ids. Null text yields 0
    for every metric and fails `too_short`.
    """
    path = path or scratch_folder(docs_df.sparkSession, "quality-ledger")
    failures_sql = " | ".join(
        f"if({condition}, {rules_to_bitmask([rule])}L, 0L)"
        for rule, condition in RULES.items()
    )
    ledger_df = _compute_text_metrics(docs_df).selectExpr(
        "*", f"{failures_sql} AS failures"
    )
    ledger_df.write.parquet(path)
    return docs_df.sparkSession.read.schema(ledger_df.schema).parquet(path)


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def passes_policy(version: int) -> str:
    """Return a SQL predicate matching ledger rows that pass every rule in the policy."""
    return f"(failures & {rules_to_bitmask(POLICIES[version])} = 0)"


def apply_policy(ledger_df: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Add the `policy` version and a `kept` flag indicating whether each document passes it."""
    return ledger_df.selectExpr(
        "*", f"{version:d} AS policy", f"{passes_policy(version)} AS kept"
    )


def ablations(ledger_df: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Report each `rule` with its `enforced` flag, `failed` document count and marginal impact.

    `decided_documents` and `decided_words` cover documents that fail this rule and no other
    enforced rule: the data recovered by disabling an enforced rule, or lost by enabling a new one.
    """
    policy_mask = rules_to_bitmask(POLICIES[version])
    rules_sql = ", ".join(
        f"struct('{rule}' AS rule, {rules_to_bitmask([rule])}L AS bit)"
        for rule in RULES
    )
    is_only_failure = f"failures & ({policy_mask} | bit) = bit"
    return (
        ledger_df.groupBy("failures")
        .agg(*named(documents="count(1)", words="sum(n_words)"))
        .selectExpr("*", f"inline(array({rules_sql}))")
        .groupBy("rule", *named(enforced=f"bit & {policy_mask} != 0"))
        .agg(
            *named(
                failed="sum(if(failures & bit != 0, documents, 0))",
                decided_documents=f"sum(if({is_only_failure}, documents, 0))",
                decided_words=f"sum(if({is_only_failure}, words, 0))",
            )
        )
    )


def _compute_text_metrics(docs_df: DataFrame) -> DataFrame:
    """Compute text metrics for each document without a shuffle.

    Each array is a separate column referenced more than once, so Spark computes it once per row
    instead of inlining its expression into a lambda that runs once per element.
    """
    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, r'[#*$%&|<>]')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _REPEATED_WORD_COUNT,
        "n_letters": r"length(regexp_replace(text, r'[^\p{L}\p{M}]+', ''))",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    }
    return (
        docs_df.selectExpr("doc_id", "nvl(text, '') AS text")
        .selectExpr(
            "*",
            f"regexp_extract_all(text, r'{WORD_CHARACTER}+', 0) AS words",
            rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_CHARACTER}') AS lines",
        )
        .selectExpr("*", f"{_HASHED_WINDOWS} AS hashed")
        .selectExpr("*", f"{_REPEAT_CANDIDATES} AS suspects")
        .selectExpr(
            "doc_id", *(f"bigint({sql}) AS {name}" for name, sql in metrics.items())
        )
    )
