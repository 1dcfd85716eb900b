"""Find credentials in texts and tell live ones from copied examples.

A credential of somebody stands in texts of one owner; the password of a
tutorial is copied by many.  Candidates are therefore counted over the whole
corpus, by distinct repositories and owners.  Everything here is DataFrame
functions: no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtrecon.llm.tables import doc_id, placed, stored


@dataclass(frozen=True)
class Kind:
    """A pattern of candidates; ``value`` is the group that holds the credential.

    ``layout`` matches what may differ between copies of one credential.
    """

    name: str
    pattern: str
    value: int = 0
    least: int = 1
    layout: str = ""


#: Kinds that are always reported, in the order in which equal starts are listed.
BASE = (
    Kind(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        value=2,
        least=6,
    ),
    # A run is matched as a whole or not at all, so its least length can stand in the pattern.
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", r"[0-9a-f]{24,}"),
)
#: Kinds that are reported where corpus counts do not show them to be examples.
MORE = (
    Kind("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Kind("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*"),
    # Up to the END line, however line breaks are written; a key that is cut off
    # ends with its last header, base64 or line break.
    Kind(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"((?:[^-]|-(?!----))*+(?=-{5,}END [A-Z ]*PRIVATE KEY-----)"
        r"|(?:\s|\\+[nrt]|(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=])*+)"
        r"(?:-{5,}END [A-Z ]*PRIVATE KEY-----)?",
        value=1,
        least=8,  # less is no key, but code or prose about these lines
        layout=r"\\+[nrt]|(?:Proc-Type|DEK-Info):[^\r\n\\]*|[^A-Za-z0-9+/=]",
    ),
)
#: A value that more owners than this have is a copied example.
MAX_OWNERS = 2
#: So is one that more repositories have, even if they all belong to one owner.
MAX_REPOSITORIES = 10
_SPAN = "struct<start:int,kind:int,name:string,end:int,value:long>"


def _spans(text: Column, number: int, kind: Kind) -> Column:
    """Start, end (code points) and hashed value of each match, leftmost first."""
    pattern = F.lit(kind.pattern)
    parts = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(kind.value)).alias("value"),
    )
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        value = F.regexp_replace(part.value, kind.layout, "") if kind.layout else part.value
        start = state.at + F.length(part.before)
        end = start + F.coalesce(F.length(part.whole), F.lit(0))
        span = F.struct(
            start.alias("start"),
            F.lit(number).alias("kind"),
            F.lit(kind.name).alias("name"),
            end.alias("end"),
            F.xxhash64(value).alias("value"),
        )
        found = F.coalesce(F.length(value) >= kind.least, F.lit(False))  # nothing follows the last part
        return F.struct(
            end.alias("at"), F.when(found, F.array_append(state.spans, span)).otherwise(state.spans).alias("spans")
        )

    none = F.array().cast(f"array<{_SPAN}>")
    return F.when(text.rlike(kind.pattern), F.aggregate(parts, begin, step, lambda s: s.spans)).otherwise(none)


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of all spans, by start and order of kinds."""
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["name"], s.start, s.end)),
        ",",
    )


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    max_owners: int = MAX_OWNERS,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """Candidate credentials of each text, with a corpus-wide verdict.

    ``docs`` needs ``doc_id``, ``text`` and the columns named by ``repository``
    and ``owner``; others are ignored.  Returns for each row ``doc``,
    ``version`` (see ``tables.placed``), ``base`` and ``live``: all spans of
    :data:`BASE`, and the spans of any kind whose value at most ``max_owners``
    owners and ``max_repositories`` repositories have.  Null texts count as
    empty, a null owner as one owner.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [_spans(text, i, kind) for i, kind in enumerate(BASE + MORE)]
    found = stored(
        placed(
            docs,
            F.col(repository).cast("string").alias("repository"),
            F.col(owner).cast("string").alias("owner"),
            F.concat(*kinds[: len(BASE)]).alias("base"),
            F.concat(*kinds[len(BASE) :]).alias("more"),
        ),
        "secrets",
    )
    seen = found.where("size(base) + size(more) > 0").select(
        "doc", "version", "repository", "owner", F.explode(F.concat("base", "more")).alias("span")
    )
    # Counting step by step lets every map task merge the copies of a hot value.
    owners = (
        seen.groupBy(F.col("span.value").alias("value"), "owner", "repository")
        .agg(F.lit(1).alias("one"))
        .groupBy("value", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    rare = stored(owners.where((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)), "secret-owners")
    live = (
        seen.join(rare, F.col("span.value") == F.col("value"), "left_semi")
        .groupBy("doc", "version")
        .agg(F.array_sort(F.collect_set("span")).alias("live"))
    )
    none = F.array().cast(f"array<{_SPAN}>")
    return found.join(live, ["doc", "version"], "left").select(
        "doc", "version", "base", F.coalesce("live", none).alias("live")
    )


def _is(kind: Kind) -> Callable[[Column], Column]:
    return lambda span: span["name"] == kind.name


def secret_report(docs: DataFrame, **options: object) -> DataFrame:
    """One row of counts and span lists for each text of ``docs``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base spans, ``base``
    lists them and ``spans`` adds the live ones of other kinds; ``n_live`` and
    ``n_example`` split the base spans by the corpus-wide verdict.
    """
    found = scan_secrets(docs, **options)
    counts = [F.size(F.filter("base", _is(kind))).cast("long").alias(f"n_{kind.name}") for kind in BASE]
    example = F.size(F.array_except("base", "live")).cast("long")
    return found.select(
        doc_id(),
        *counts,
        joined_spans(F.col("base")).alias("base"),
        joined_spans(F.array_union("base", "live")).alias("spans"),
        (F.size("base") - example).alias("n_live"),
        example.alias("n_example"),
    )


def mask_secrets(docs: DataFrame, mask: str = "<secret>", **options: object) -> DataFrame:
    """``docs`` with every live credential in ``text`` replaced by ``mask``.

    Copied examples stay.  No row is dropped; rows without a live credential
    and all other columns are unchanged.
    """
    live = scan_secrets(docs, **options).where("size(live) > 0").select("doc", "version", "live").distinct()
    columns = [F.col(c) for c in docs.columns]
    keyed = placed(docs, F.struct(*columns).alias("row"))
    text = F.col("row.text")
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        out = F.concat(state.out, text.substr(state.at + 1, span.start - state.at), F.lit(mask))
        inside = span.start < state.at  # part of a span that is masked already
        return F.struct(
            F.greatest(state.at, span.end).alias("at"), F.when(inside, state.out).otherwise(out).alias("out")
        )

    masked = F.aggregate("live", begin, step, lambda s: F.concat(s.out, text.substr(s.at + 1, F.length(text))))
    rows = keyed.join(live, ["doc", "version"], "left")
    return rows.select(
        *(
            (F.when(F.col("live").isNotNull(), masked).otherwise(text) if c == "text" else F.col("row")[c]).alias(c)
            for c in docs.columns
        )
    )
