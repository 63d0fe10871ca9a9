"""Landing-file readers, run-stamped sinks and text helpers on small hand-made inputs."""

import os
import tempfile

from pyspark.sql import functions as F

from aerolith.functions import normalise_status, standard_flight_number, strip_accents
from aerolith.sources.files import list_files
from aerolith.sources.registry_files import RAW_HEADER, read_registry_files

# Made-up registry lines (no real company data).
HEADER = ";".join(RAW_HEADER)
ROW_A = "ALFA AÉREA S.A.;AAA 0A;00.000.001/0001-00;CARGA, PASSAGEIROS; RUA UM, 1;(00) 0000-0001;a@example.com  ;ATO 1;13/02/2020;13/02/2030"
ROW_B = "BETA TÁXI LTDA;BBB;00.000.002/0001-00;CARGA;RUA DOIS, 2;(00) 0000-0002;;ATO 2;01/03/2021;"


def _write(folder, name, text, bom=False):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(("\ufeff" if bom else "") + text)
    return path


def test_registry_files_align_by_header_and_keep_positions(spark):
    folder = tempfile.mkdtemp(prefix="registry-")
    _write(folder, "a.csv", f"{HEADER}\n{ROW_A}\n{ROW_B}\n")
    # Second file: columns reversed and the validity column missing.
    short = [h for h in RAW_HEADER if h != "Validade Operacional"][::-1]
    values = ROW_A.split(";")[:9][::-1]
    _write(folder, "b.csv", ";".join(short) + "\n" + ";".join(values) + "\n")
    rows = read_registry_files(spark, list_files(spark, folder)).orderBy("source_file", "source_row").collect()
    assert [(r.source_file, r.source_row) for r in rows] == [("a.csv", 0), ("a.csv", 1), ("b.csv", 0)]
    a0, a1, b0 = rows
    assert a0.address == " RUA UM, 1" and a0.email == "a@example.com  "
    assert (a0.icao, a0.iata) == ("AAA", "0A") and (a1.icao, a1.iata) == ("BBB", None)
    assert a1.email is None and a1.valid_until is None
    assert b0.airline_name == a0.airline_name and b0.tax_id == a0.tax_id and b0.valid_until is None


def test_status_and_number_standardisation(spark):
    rows = [(" Realizado ", "0070"), ("NÃO INFORMADO", "000"), ("cancelado\t", " 12 "), (None, None),
            ("Não Informado", "")]
    df = spark.createDataFrame(rows, "s string, n string")
    got = df.select(normalise_status(F.col("s")).alias("s"),
                    standard_flight_number(F.col("n")).alias("n")).collect()
    assert [(r.s, r.n) for r in got] == [("REALIZADO", "70"), ("NAO INFORMADO", "0"),
                                         ("CANCELADO", "12"), (None, None), ("NAO INFORMADO", None)]
    twice = df.select(normalise_status(normalise_status(F.col("s"))).alias("s")).collect()
    assert [r.s for r in twice] == [r.s for r in got]


def test_strip_accents_decomposes(spark):
    df = spark.createDataFrame([("ÁÉÍÓÚ ãõç Ñ",), ("é",)], "s string")
    assert [r.s for r in df.select(strip_accents(F.col("s")).alias("s")).collect()] == ["AEIOU aoc N", "e"]
