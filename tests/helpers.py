"""Small claims tables built in the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Made-up claims for the tests, small enough to check by hand.
LABELED_CSV = """id,cat1,cat2,cat109,num1,loss
1,A,X,P,0.10,100.0
2,B,X,Q,0.20,200.0
3,A,Y,R,0.30,300.0
4,,Y,S,0.40,400.0
5,B,Y,T,NaN,500.0
6,C,X,U,0.60,
7,B,Y,V,0.70,700.0
"""

SCORING_CSV = """id,cat1,cat2,cat109,num1
8,D,X,P,0.80
9,A,Y,W,0.90
10,C,,P,1.00
"""


def write_text(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def csv_pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The hand-checkable labeled and open tables, read as the workflow's loader reads CSV."""
    from claimwise.sources.csv_files import read_csv
    labeled = read_csv(spark, write_text(f"{folder}/train.csv", LABELED_CSV))
    scoring = read_csv(spark, write_text(f"{folder}/test.csv", SCORING_CSV))
    return labeled, scoring
