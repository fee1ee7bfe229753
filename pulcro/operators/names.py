"""Person-name and company-name tests built from keyword scorers.

The keyword lists (legal suffixes, professional titles, payment words) are
constants of the rules, normalized once at plan time; the scorers run in
Arrow batches, each batch scoring its distinct values once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulcro.functions.similarity import keyword_partial_udf, title_strip_udf, word_run_udf
from pulcro.functions.text import company_form, flag_long, name_norm

# Legal-entity suffixes of Mexican company names, upper case with dots
# turned to spaces.
COMPANY_SUFFIXES = ["S A DE C V", "S DE R L DE C V", "S C", "A C", "S A", "S DE R L", "SAB DE CV"]

# Professional titles that may precede a person's name, in normalized form
# (dots turned to spaces).
TITLES = [
    "LIC", "ING", "DR", "DOC", "MTRO", "MA", "ARQ", "C P", "Q F B", "M C", "M I",
    "M D", "M V Z", "PSIC", "ABOG", "T S", "ECON", "ADM", "C D", "ENF", "C", "CIVIL",
]

# Payment-method keywords: bank transfer first, then cash.
TRANSFER_WORDS = ["TRANSFERENCIA", "TRANSF", "TRANSFER"]
CASH_WORDS = ["EFEC", "EFECTIVO", "CONTADO"]


def is_company(c: Column, threshold: int = 90) -> Column:
    """True when the value has ``partial >= threshold`` to a legal suffix, at
    its end or elsewhere (even inside a name, so MARIA CRUZ contains A C).
    Blank values give false; NULL gives NULL."""
    shortest_first = sorted(COMPANY_SUFFIXES, key=len)  # they occur within the others and decide most names
    return keyword_partial_udf(shortest_first, threshold)(company_form(c)) >= 0


def is_company_by_words(c: Column, threshold: int = 90) -> Column:
    """True when some run of whole words has ``ratio >= threshold`` to a legal
    suffix, so MARIA CRUZ is no company. Blank values give false."""
    return word_run_udf(COMPANY_SUFFIXES, threshold)(company_form(c))


def strip_titles(n: Column, threshold: int = 90) -> Column:
    """Drop leading tokens of a normalized name while they have
    ``ratio >= threshold`` to a title."""
    return title_strip_udf(TITLES, threshold)(n)


def person_name_body(c: Column) -> Column:
    """Normalized (dots to spaces), titles stripped, long names flagged."""
    return flag_long(strip_titles(name_norm(c)))


def payment_method(n: Column, threshold: int = 80) -> Column:
    """TRANSFERENCIA BANCARIA or EFECTIVO by fuzzy keyword, transfer first."""
    idx = keyword_partial_udf(TRANSFER_WORDS + CASH_WORDS, threshold)(F.when(n != "", n))
    return (F.when(idx.between(0, len(TRANSFER_WORDS) - 1), F.lit("TRANSFERENCIA BANCARIA"))
            .when(idx >= len(TRANSFER_WORDS), F.lit("EFECTIVO")))
