"""Lender names: spelling variants join, different institutions stay apart."""

import pytest

from quarry.jobs import loan_jobs
from quarry.plans.lenders import lender_identities

SCHEMA = "lender string"

# Invented lenders, each with misspelt or shortened forms made up for the test.
VARIANTS = {
    "Harborview State Bank": ["Harborveiw State Bank", "HARBORVIEW STATE BANK", "Harborview State Bnak"],
    "Millstone Credit Union": ["Milstone Credit Union", "Millstone CU"],
    "Pinecrest Bank, N.A.": ["Pinecrest Bank,N.A.", "Pinecrist Bank, N.A.", "Pinecrest Bank National Association"],
    "Quarterdeck Capital, LLC": ["Quarterdeck Capital LLC", "Quarterdek Capital, LLC"],
    "Redwater Savings Bank": ["Redwatter Savings Bank", "redwater savings bank"],
    "Silverlake Federal Credit Union": ["Silverlake FCU", "Silverlaek Federal Credit Union"],
    "Thornfield Community Bank": ["Thornfeild Community Bank", "Thornfield  Community Bank"],
    "Umberland Bank & Trust": ["Umberland Bank and Trust", "Umberlend Bank & Trust"],
    "Crédit Valmont": ["Crédit Valmont", "CRÉDIT VALMONT"],
}
ALONE = ["Harborview Credit Union", "Redwater Capital, LLC", "Bank of Ostrava", "Bank", "&&"]


def test_planted_variants_join_and_others_stay_apart(spark):
    rows = [(name,) for name in VARIANTS for _ in range(40)]
    rows += [(v,) for variants in VARIANTS.values() for v in variants] + [(name,) for name in ALONE for _ in range(30)]
    rows += [(None,), ("",), ("  ",)]
    got = {r["lender"]: r for r in lender_identities(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {v: name for name, variants in VARIANTS.items() for v in [name, *variants]} | {name: name for name in ALONE}
    assert {k: r["institution"] for k, r in got.items()} == expected
    assert got["Harborview State Bnak"]["institution_loans"] == 43
    assert got["Harborview Credit Union"]["probability"] is None


def test_no_lenders(spark):
    assert lender_identities(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_extracts_hold_variants_in_case_and_spacing_only(spark, data_dir, name):
    rows = loan_jobs.lender_identities(spark, data_dir(name)).collect()

    def plain(lender: str) -> str:
        return " ".join(lender.upper().replace(",", ", ").split())

    assert len({r["lender"] for r in rows}) == len(rows)
    assert all(plain(r["lender"]) == plain(r["institution"]) for r in rows)
    assert len({r["institution"] for r in rows}) == len({plain(r["lender"]) for r in rows})
