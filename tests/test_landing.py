"""Landing-zone parsing on hand-built files. The records are made up for the
tests: quoted separators, doubled quotes, a quoted line break, CRLF, blank,
short and over-long records, and null tokens."""

import datetime as dt

from pyspark.sql import functions as F

from quadro.plans import ingestion
from quadro.sources import landing as lz

HEADER = "ID_SERVIDOR_PORTAL;NOME;CPF;COD_UORG_LOTACAO;COD_ORG_LOTACAO;NOVA\r"
RECORDS = [
    HEADER,
    '1;"SILVA; ""NETO""";NA;10;20;x\r',
    '2;"LINHA\nQUEBRADA";#N/A;;21;\r',
    "\r",
    "3;CURTO\r",
    "4;LONGO;1;2;3;4;5\r",
    "5; espaço ;NULL;abc;22;y\r",
]


def _landing(spark, path="entrada/siape/202512_Cadastro_01_00.csv", records=RECORDS, charset="latin-1"):
    t0 = dt.datetime(2026, 1, 5, 23, 0, 0)
    rows = [(path, i, r.encode(charset), t0 + dt.timedelta(seconds=i)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "arquivo STRING, linha BIGINT, conteudo BINARY, recebido_em TIMESTAMP_NTZ")


def test_parse_register(spark):
    recs = ingestion.register_records(_landing(spark), "siape/")
    cols = ingestion.register_columns(["id_servidor_portal", "nome", "cpf", "cod_uorg_lotacao", "cod_org_lotacao"],
                                      ingestion.header_names(recs))
    assert cols[-1] == ("nova", "string")
    rows, rejected = ingestion.parse_register(recs, cols, dt.datetime(2026, 1, 6))
    got = {r["id_servidor_portal"]: r for r in rows.collect()}
    assert sorted(got) == [1, 2, 3, 5]
    assert got[1]["nome"] == 'SILVA; "NETO"' and got[1]["cpf"] is None and got[1]["nova"] == "x"
    assert got[2]["nome"] == "LINHA\nQUEBRADA" and got[2]["cod_uorg_lotacao"] is None and got[2]["nova"] is None
    assert got[3]["nome"] == "CURTO" and got[3]["cpf"] is None and got[3]["nova"] is None
    assert got[5]["nome"] == " espaço " and got[5]["cod_uorg_lotacao"] is None
    assert got[1]["_arquivo_origem"] == "siape/202512_Cadastro_01_00.csv"
    rej = rejected.collect()
    assert [(r["linha"], r["motivo"]) for r in rej] == [(5, "too_many_fields")]


def test_malformed_counts(spark):
    recs = lz.decoded(_landing(spark), "ISO-8859-1")
    counts = recs.filter(F.col("linha") > 0).select(
        F.col("linha"), lz.field_count(F.col("text"), ";").alias("n"), (F.col("text") == "").alias("blank")
    ).collect()
    by_line = {r["linha"]: (r["n"], r["blank"]) for r in counts}
    assert by_line[1][0] == 6 and by_line[2][0] == 6 and by_line[3][1] and by_line[4][0] == 2 and by_line[5][0] == 7


def test_header_only_file_adds_nothing(spark):
    recs = ingestion.register_records(_landing(spark, records=[HEADER]), "siape/")
    rows, _ = ingestion.parse_register(recs, [("id_servidor_portal", "bigint")], dt.datetime(2026, 1, 6))
    assert rows.count() == 0


def test_skip_files_already_loaded(spark):
    recs = ingestion.register_records(_landing(spark), "siape/")
    log = spark.createDataFrame([("siape/202512_Cadastro_01_00.csv", "SUCESSO")], "arquivo STRING, status STRING")
    assert ingestion.pending_files(recs, log).count() == 0
    log = spark.createDataFrame([("siape/202512_Cadastro_01_00.csv", "ERRO")], "arquivo STRING, status STRING")
    assert ingestion.pending_files(recs, log).count() == len(RECORDS)


def test_sample_types_and_ddl(spark):
    recs = ingestion.register_records(_landing(spark), "siape/")
    hdr = lz.headers(recs, ";", lower=False)
    assert hdr.first()["header"][0] == "ID_SERVIDOR_PORTAL"


def test_generic_loader_statuses(spark, sf001):
    out = {r["arquivo"]: r for r in ingestion.load_generic_csv(spark, sf001).collect()}
    first, second = sorted(out)
    assert out[first]["status"] == "ok" and out[first]["n_rows"] > 0 and out[first]["error"] is None
    assert out[second]["status"] == "error" and out[second]["n_rows"] == 0 and out[second]["error"]


def test_generic_types(spark, sf001):
    from quadro.plans.common import landing

    schema, _ = ingestion.plan_generic_loads(landing(spark, sf001))
    types = dict(schema)
    assert types["ID_INTERNACAO"] == "bigint" and types["VALOR_TOTAL"] == "double"
    assert types["OBITO"] == "boolean" and types["DATA_INTERNACAO"] == "string"


def test_schema_discovery_ddl_runs_in_duckdb(spark, sf001):
    import duckdb

    types = ingestion.schema_discovery_ddl(spark, sf001)
    ddl = ingestion.create_table_ddl(types).first()["ddl"]
    con = duckdb.connect()
    con.execute(ddl)
    cols = con.execute("DESCRIBE cadastro_bronze").fetchall()
    assert [c[0] for c in cols] == [r["coluna"] for r in types.orderBy("posicao").collect()]
    assert not ddl.rstrip().rstrip(")").rstrip().endswith(",")


def test_ingest_matches_malformed_report(spark, sf001):
    rows = ingestion.ingest_active_register(spark, sf001)
    rep = ingestion.malformed_record_report(spark, sf001).filter(F.col("arquivo").startswith("entrada/siape/"))
    expected = rep.agg(F.sum(F.col("records") - F.col("blank") - F.col("long"))).first()[0]
    assert rows.count() == expected


def test_snapshot_diff(spark):
    # Made-up retiree rows: (id, matricula, tipo).
    schema = "id_servidor_portal BIGINT, matricula STRING, tipo STRING"
    old = spark.createDataFrame(
        [(1, "a", "X"), (1, "a", "X"), (2, "b", "X"), (3, None, "X"), (4, "d", "X"), (5, "e", "X"), (5, "e", "Y")],
        schema,
    )
    new = spark.createDataFrame(
        [(1, "a", "X"), (3, None, "Z"), (4, "d", "X"), (4, "d", "X"), (5, "e", "Y"), (6, "f", "X")], schema
    )
    got = {(r[0], r[1]): r[2] for r in ingestion.snapshot_diff(
        old, new, ["id_servidor_portal", "matricula"], ["id_servidor_portal", "matricula", "tipo"]
    ).collect()}
    assert got == {(2, "b"): "removed", (3, None): "changed", (5, "e"): "changed", (6, "f"): "added"}
    assert ingestion.snapshot_diff(old, old, ["id_servidor_portal", "matricula"],
                                   ["id_servidor_portal", "matricula", "tipo"]).count() == 0
