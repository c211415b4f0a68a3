"""Credentials in a text corpus, and how widely each one is copied.

A string that many owners have is most likely an example from documentation; one that a
single owner has looks live.  Only hashes of the credentials leave the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.lineage import materialise
from delaylake.llm.arrays import running


@dataclass(frozen=True)
class SecretKind:
    """A form of credential: its pattern, the group with the secret itself, and that group's least length."""

    name: str
    pattern: str
    group: int = 0
    least: int = 0
    #: Further patterns that the secret must contain.
    holds: tuple[str, ...] = ()
    #: Report it only where its ownership makes it look live.
    only_live: bool = False


KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    SecretKind("access", "AKIA[A-Z0-9]{14,}"),
    SecretKind("hex", "[0-9a-f]{16,}"),
    SecretKind("random", "[A-Za-z0-9+/_-]{24,}", holds=("[0-9]", "[A-Z]", "[a-z]"), only_live=True),
)
#: A credential of at least this many owners counts as a widely copied example.
SHARED_OWNERS = 3


def _split(text: Column, pattern: str) -> Column:
    """The parts of a text between the matches of a pattern, one more than there are matches."""
    return F.split(text, pattern, -1)


def _found(text: Column, kind: SecretKind, number: int) -> Column:
    """Spans of one kind of credential: code points from ``start`` to ``end``, with the secret's hash."""
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else whole
    # Each match begins after all earlier matches and all parts before it.
    steps = F.zip_with(
        _split(text, kind.pattern),
        F.concat(F.array(F.lit("")), whole),
        lambda part, match: (F.length(part) + F.length(match)).cast("long"),
    )
    starts = running(steps, F.lit(0).cast("long"), lambda a, b: a + b)
    spans = F.transform(
        F.arrays_zip(whole.alias("whole"), value.alias("value"), starts.alias("start")),
        lambda m: F.struct(
            m.start.alias("start"),
            F.lit(number).alias("kind"),
            (m.start + F.length(m.whole)).alias("end"),
            F.when(
                (F.length(m.value) >= kind.least) & F.array_join(F.array(*[m.value.rlike(p).cast("string") for p in kind.holds], F.lit("true")), "").rlike("^(true)+$"),
                F.sha2(m.value, 256),
            ).alias("hash"),
        ),
    )
    return F.when(text.rlike(kind.pattern), F.filter(spans, lambda s: s.hash.isNotNull()))


def secret_spans(docs: DataFrame, owner: str, repository: str, shared_owners: int = SHARED_OWNERS) -> DataFrame:
    """Credentials of every text in ``docs`` (``doc_id, text``), with the ownership of each.

    Returns ``doc_id`` and ``secrets``: an array in text order of ``start``, ``end`` (code
    points, end exclusive), ``kind`` (name), ``hash``, ``n_owners``, ``n_repositories`` and
    ``live``.  A credential is live-looking when fewer than ``shared_owners`` owners have
    it; a null owner or repository counts as one of its own.  ``owner`` and ``repository`` are
    SQL expressions over the columns of ``docs``.  Kinds marked ``only_live``
    are left out elsewhere.  Null texts have no secrets, repeated rows are reported each,
    and an empty table stays empty.
    """
    spans = F.array_sort(F.flatten(F.array_compact(F.array(*[_found(F.col("text"), k, i) for i, k in enumerate(KINDS)]))))
    texts = docs.select(
        "doc_id",
        F.expr(owner).cast("string").alias("owner"),
        F.expr(repository).cast("string").alias("repository"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # Written once: the row numbers stay the same however often tasks run again.
    found = materialise(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "owner", "repository", spans.alias("spans")), "secrets")
    single = found.select("row", "owner", "repository", F.explode("spans").alias("span")).select("row", "owner", "repository", "span.*")
    # Counting in steps combines the copies of a hot credential before they are shuffled.
    owned = single.select("hash", "owner", "repository").distinct().groupBy("hash", "owner").agg(F.count("*").alias("n"))
    frequency = owned.groupBy("hash").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories"))
    names = F.array(*[F.lit(k.name) for k in KINDS])
    only_live = [i for i, k in enumerate(KINDS) if k.only_live]
    live = F.col("n_owners") < shared_owners
    judged = (
        single.join(frequency, "hash")
        .where(live | ~F.col("kind").isin(only_live))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "hash", "n_owners", "n_repositories", live.alias("live")))).alias("secrets"))
    )
    named = F.transform("secrets", lambda s: s.withField("kind", F.get(names, s.kind)))
    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce(named, F.array()).alias("secrets"))


def mask_secrets(docs: DataFrame, owner: str, repository: str, mask: str = "<secret>", shared_owners: int = SHARED_OWNERS) -> DataFrame:
    """``docs`` with every live-looking credential in ``text`` replaced by ``mask``.

    Widely copied examples stay.  ``n_chars`` follows the text if there is such a column.
    Rows with the same ``doc_id`` are masked alike; all columns and rows are kept.
    """
    live = (
        secret_spans(docs, owner, repository, shared_owners)
        .select("doc_id", F.explode("secrets").alias("secret"))
        .where("secret.live")
        .groupBy("doc_id")
        .agg(F.collect_set("secret.hash").alias("hashes"))
        .select(F.col("doc_id").alias("masked_id"), "hashes")
    )
    text = F.col("row.text")
    for kind in KINDS:
        matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
        text = F.array_join(
            F.flatten(
                F.zip_with(
                    _split(text, kind.pattern),
                    F.zip_with(matches, values, lambda m, v: F.when(F.array_contains("hashes", F.sha2(v, 256)), F.concat(F.expr("''"), F.replace(m, v, F.lit(mask)))).otherwise(m)),
                    lambda part, match: F.array(part, match),
                )
            ),
            "",
        )
    joined = docs.select(F.struct("*").alias("row")).join(live.hint("merge"), F.col("row.doc_id").eqNullSafe(F.col("masked_id")), "left")
    new_text = F.when(F.col("hashes").isNull(), F.col("row.text")).otherwise(text)
    columns = {"text": new_text, "n_chars": F.length(new_text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return joined.select(*[columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
