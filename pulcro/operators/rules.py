"""Cleaning rules and the engine that applies a column-to-rule routing.

A rule turns one raw text cell into one clean cell. Most rules are pure
Column expressions. Rules that consult a reject list or a catalog declare the
normalized keys they need; the engine then

1. collects the distinct keys of all routed columns in one pass,
2. scores them against the lists and catalogs and stores the hits, so that
   Spark knows their size when joining,
3. attaches hits, matches and codes to each row with hash joins on the keys, and
4. evaluates every rule's result expression in one projection.

So a whole-table clean is two scans (keys, then the projection), no
per-column shuffles of the table itself, and each list is scored once per
distinct value, not per cell.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulcro.functions import text as tx
from pulcro.operators.catalogs import catalog_matches, code_map
from pulcro.operators.lists import hits_by_list, reject_hits
from pulcro.operators.names import is_company, is_company_by_words, payment_method, person_name_body
from pulcro.session import stored
from pulcro.sources.tables import Lookups

class Ctx:
    """Per-column accessors handed to a rule's result and audit functions."""

    def __init__(self, prefix: str):
        self.prefix = prefix

    def key(self, name: str) -> Column:
        return F.col(f"{self.prefix}{name}")

    def hit(self, name: str, lista: str) -> Column:
        return F.col(f"{self.prefix}{name}__hit_{lista}")

    def code(self, name: str) -> Column:
        return F.col(f"{self.prefix}{name}__code")

    def match(self, name: str) -> Column:
        return F.col(f"{self.prefix}{name}__match")


@dataclass
class Rule:
    """One cleaning rule.

    ``list_keys(raw)`` gives ``{key: (text, lists)}``: texts whose normalized
    forms are the keys scored against reject lists. ``code_keys(raw)`` gives
    ``{key: (text, catalog)}``: keys to be looked up in a name-to-code map
    (``alias_moneda`` or a code catalog), ``match_keys(raw)`` likewise keys to
    be matched to a catalog's entries. ``result(raw, ctx)`` is the clean
    value. ``audit(raw, ctx)`` is NULL or a struct
    ``(reason, lista, entry, score)`` describing why the cell was rejected.
    """

    name: str
    dtype: str
    result: Callable[[Column, Ctx], Column]
    list_keys: Callable[[Column], dict] = field(default=lambda c: {})
    code_keys: Callable[[Column], dict] = field(default=lambda c: {})
    match_keys: Callable[[Column], dict] = field(default=lambda c: {})
    audit: Callable[[Column, Ctx], Column] | None = None


def _audit(reason: str, lista: Column | str | None, hit: Column | None) -> Column:
    lista_c = F.lit(lista) if isinstance(lista, str) or lista is None else lista
    entry = hit.getField("entry") if hit is not None else F.lit(None).cast("string")
    score = hit.getField("score") if hit is not None else F.lit(None).cast("double")
    return F.struct(F.lit(reason).alias("reason"), lista_c.cast("string").alias("lista"),
                    entry.alias("entry"), score.alias("score"))


def _list_only(lista: str, out: Callable[[Column], Column] | None = None,
               skip: Callable[[Column], Column] | None = None) -> Rule:
    """Rules that NULL a cell when ``norm(v)`` hits ``lista``; survivors are
    ``out(v)``, by default the key ``norm(v)`` itself. ``skip(v)`` true
    means NULL before the list is consulted."""

    def result(c, ctx):
        kept = ctx.key("n") if out is None else out(c)
        r = F.when(ctx.hit("n", lista).isNotNull(), F.lit(None)).otherwise(kept)
        return r if skip is None else F.when(skip(c), F.lit(None)).otherwise(r)

    def audit(c, ctx):
        fired = ctx.hit("n", lista).isNotNull()
        if skip is not None:
            fired = fired & ~skip(c)
        return F.when(fired, _audit("reject_list", lista, ctx.hit("n", lista)))

    return Rule(name=f"list_{lista}", dtype="string", result=result,
                list_keys=lambda c: {"n": (c, (lista,))}, audit=audit)


def _person_name(names: str = "nombre", company: Callable[[Column], Column] = is_company) -> Rule:
    """Names tested against the reject lists ``names`` and ``domicilios``."""

    def early_null(c):
        return tx.is_number_text(c) | tx.has_digit(c)

    def result(c, ctx):
        hit = ctx.hit("n", names).isNotNull() | ctx.hit("n", "domicilios").isNotNull()
        return (F.when(early_null(c) | hit, F.lit(None))
                .when(company(c), F.lit(None))
                .otherwise(person_name_body(c)))

    def audit(c, ctx):
        hn, hd = ctx.hit("n", names), ctx.hit("n", "domicilios")
        fired = ~early_null(c) & (hn.isNotNull() | hd.isNotNull())
        lista = F.when(hn.isNotNull(), F.lit(names)).otherwise(F.lit("domicilios"))
        return F.when(fired, _audit("reject_list", lista, F.coalesce(hn, hd)))

    return Rule(name="person_name", dtype="string", result=result,
                list_keys=lambda c: {"n": (c, (names, "domicilios"))}, audit=audit)


def _person_name_draft() -> Rule:
    def result(c, ctx):
        hit = ctx.hit("n", "domicilios").isNotNull()
        return F.when(hit | is_company(c), F.lit(None)).otherwise(c)

    return Rule(name="person_name_draft", dtype="string", result=result,
                list_keys=lambda c: {"n": (c, ("domicilios",))})


def _code_rule(catalog: str) -> Rule:
    """Code typed as a number or as a name: integer-looking text loses its
    decimals; list hits give NULL; a catalog name gives its code; other text
    passes through normalized."""

    def result(c, ctx):
        n = ctx.key("n")
        return (F.when(ctx.hit("n", "domicilios").isNotNull(), F.lit(None))
                .when(n == "", F.lit(None))
                .otherwise(F.coalesce(ctx.code("n"), n)))

    def audit(c, ctx):
        h = ctx.hit("n", "domicilios")
        return F.when(h.isNotNull(), _audit("reject_list", "domicilios", h))

    return Rule(name=f"code_{catalog}", dtype="string", result=result,
                list_keys=lambda c: {"n": (tx.extract_integer(c), ("domicilios",))},
                code_keys=lambda c: {"n": (tx.extract_integer(c), catalog)}, audit=audit)


def _currency() -> Rule:
    def result(c, ctx):
        return F.when(ctx.key("cur") == "", F.lit(None)).otherwise(ctx.code("cur"))

    return Rule(name="currency", dtype="string", result=result,
                code_keys=lambda c: {"cur": (c, "alias_moneda")})


def _catalog_rule(catalog: str) -> Rule:
    return Rule(name=f"catalog_{catalog}", dtype="string",
                result=lambda c, ctx: ctx.match("n"), match_keys=lambda c: {"n": (c, catalog)})


def _country() -> Rule:
    def result(c, ctx):
        n = ctx.key("n")
        return (F.when(ctx.hit("n", "domicilios").isNotNull(), F.lit(None))
                .when(n == "MX", F.lit("MEXICO"))
                .otherwise(ctx.match("n")))

    def audit(c, ctx):
        h = ctx.hit("n", "domicilios")
        return F.when(h.isNotNull(), _audit("reject_list", "domicilios", h))

    return Rule(name="country", dtype="string", result=result,
                list_keys=lambda c: {"n": (c, ("domicilios",))},
                match_keys=lambda c: {"n": (c, "paises")}, audit=audit)


def _year() -> Rule:
    def audit(c, ctx):
        return F.when(c.isNotNull() & tx.fiscal_year(c).isNull(), _audit("year_out_of_range", None, None))

    return Rule(name="year", dtype="int", result=lambda c, ctx: tx.fiscal_year(c), audit=audit)


def _native(name: str, fn: Callable[[Column], Column], dtype: str = "string") -> Rule:
    return Rule(name=name, dtype=dtype, result=lambda c, ctx: fn(c))


RULES: dict[str, Rule] = {
    "year": _year(),
    "date": _native("date", tx.parse_report_date, "date"),
    "amount": _native("amount", tx.parse_amount, "double"),
    "tax_id": _native("tax_id", tx.tax_ids),
    "road_type": _native("road_type", tx.road_type),
    "street": _native("street", tx.street_name),
    "exterior_number": _native("exterior_number", tx.exterior_number),
    "interior_number": _native("interior_number", tx.interior_number),
    "settlement_type": _native("settlement_type", tx.settlement_type),
    "postal_code": _native("postal_code", tx.postal_code),
    "payment": _native("payment", lambda c: payment_method(tx.norm(c))),
    "procedure_type": _catalog_rule("tipo_procedimiento"),
    "state_name": _catalog_rule("entidad_federativa"),
    "country": _country(),
    "currency": _currency(),
    "person_name": _person_name(),
    "person_name_draft": _person_name_draft(),
    "company": _list_only("razon_social"),
    "address_name": _list_only("domicilios"),
    "free_text": _list_only("domicilios", skip=tx.is_nonzero_integer),
    "hyphen_text": _list_only("domicilios", out=lambda c: tx.norm(c, keep="-"),
                              skip=tx.is_nonzero_integer),
    "municipality_code": _code_rule("municipio_qro"),
    "state_code": _code_rule("entidad_federativa"),
}


#: Repairs of known quirks that a cleaning run can switch on, each alone.
REPAIRS = {
    "surname_lists": "surnames are tested against the reject lists of surnames, not of first names",
    "whole_word_suffixes": "only whole words make a person's name a company's",
    "postal_decimals": "postal codes lose a final .0 before they are judged",
}


def repaired_rule(column: str, rule: str, repairs: Collection[str]) -> Rule:
    """The rule called ``rule`` for ``column`` with some of ``REPAIRS``."""
    if unknown := set(repairs) - set(REPAIRS):
        raise ValueError(f"unknown repairs: {sorted(unknown)}")
    if rule == "person_name" and {"surname_lists", "whole_word_suffixes"} & set(repairs):
        own = [name for name in ("primer_apellido", "segundo_apellido") if column.startswith(name)]
        names = own[0] if own and "surname_lists" in repairs else "nombre"
        return _person_name(names, is_company_by_words if "whole_word_suffixes" in repairs else is_company)
    if rule == "postal_code" and "postal_decimals" in repairs:
        return _native("postal_code", tx.postal_code_without_decimals)
    return RULES[rule]


def _code_lookup(lookups: Lookups, name: str) -> DataFrame:
    if name == "alias_moneda":
        return lookups.aliases
    return code_map(lookups.catalog(name))


@dataclass
class Prepared:
    """A DataFrame with every key, hit and code column a routing needs."""

    df: DataFrame
    routing: list[tuple[str, str, Rule]]

    def ctx(self, out: str) -> Ctx:
        return Ctx(f"__{out}__")

    def results(self) -> list[Column]:
        return [rule.result(F.col(src), self.ctx(out)).cast(rule.dtype).alias(out)
                for out, src, rule in self.routing]

    def audits(self) -> list[tuple[str, str, Column]]:
        return [(out, src, rule.audit(F.col(src), self.ctx(out)))
                for out, src, rule in self.routing if rule.audit is not None]


def prepare(df: DataFrame, routing: Sequence[tuple[str, str, str | Rule]], lookups: Lookups) -> Prepared:
    """Attach to ``df`` the key, list-hit and code columns needed to apply
    ``routing``, a sequence of ``(output column, source column, rule)``; a
    rule is given by its name in ``RULES`` or itself.
    """
    resolved = [(out, src, RULES[rule] if isinstance(rule, str) else rule) for out, src, rule in routing]
    list_cols: list[tuple[str, tuple[str, ...]]] = []
    match_cols: list[tuple[str, str]] = []
    code_cols: list[tuple[str, str]] = []
    texts: dict[str, Column] = {}
    for out, src, rule in resolved:
        pre = f"__{out}__"
        for keys, cols in ((rule.list_keys, list_cols), (rule.match_keys, match_cols), (rule.code_keys, code_cols)):
            for k, (text, against) in keys(F.col(src)).items():
                texts[pre + k] = text
                cols.append((pre + k, against))
    scored = [("", name) for name, _ in list_cols] + [(catalog, name) for name, catalog in match_cols]
    if scored:
        # One scan: every text of a row that is scored, with the catalog it is for.
        # Cells repeat, so only different texts are normalized. The test for empty keys
        # comes after storing them; Spark would move it, and normalizing, ahead of distinct().
        cells = F.array(*[F.struct(F.lit(kind).alias("kind"), texts[name].alias("text")) for kind, name in scored])
        different = df.select(F.inline(cells)).where("text is not null").distinct()
        keys = stored(different.select("kind", tx.norm("text").alias("n")), "keys").where(F.length("n") > 0)
    if texts:
        df = df.withColumns({name: tx.norm(text) for name, text in texts.items()})
    if list_cols:
        lists = sorted({l for _, ls in list_cols for l in ls})
        hits = stored(hits_by_list(reject_hits(keys.where("kind = ''"), lookups.reject_lists, lists), lists), "list-hits")
        for name, ls in list_cols:
            m = hits.select(F.col("n").alias(name), *[F.col(f"hit_{l}").alias(f"{name}__hit_{l}") for l in ls])
            df = df.join(m, name, "left")
    matches = {catalog: stored(catalog_matches(keys.where(F.col("kind") == catalog), lookups.catalog(catalog)), "matches")
               for catalog in sorted({c for _, c in match_cols})}
    for name, catalog in match_cols:
        df = df.join(matches[catalog].select(F.col("n").alias(name), F.col("match").alias(f"{name}__match")), name, "left")
    tables = {cat: stored(_code_lookup(lookups, cat), "codes") for cat in sorted({c for _, c in code_cols})}
    for name, cat in code_cols:
        df = df.join(tables[cat].select(F.col("n").alias(name), F.col("code").alias(f"{name}__code")), name, "left")
    return Prepared(df, resolved)


def apply_rules(df: DataFrame, routing: Sequence[tuple[str, str, str | Rule]], lookups: Lookups,
                keep: Sequence[str] = ()) -> DataFrame:
    """``df`` cleaned by ``routing``: the ``keep`` columns unchanged, then
    one column per routed output, in routing order."""
    p = prepare(df, routing, lookups)
    return p.df.select(*[F.col(k) for k in keep], *p.results())
