"""Ingestion of landing-zone files into the bronze tables, and the audits
of those files (malformed records, header drift, schema discovery)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadro.functions.register import INTEGER_PATTERN, LANDING_NULL_TOKENS, NUMBER_PATTERN
from quadro.operators import loads
from quadro.plans.common import LOAD_LOG, bronze, landing, load_log, retirees
from quadro.session import computed_once
from quadro.sources import landing as lz
from quadro.sources import store

LATIN1 = "ISO-8859-1"
REGISTER_SEP = ";"
BIGINT_COLUMNS = ("id_servidor_portal", "cod_uorg_lotacao", "cod_org_lotacao")
ACTIVE_FOLDER = "siape/"
RETIREE_FOLDER = "aposentados/"
LINEAGE = ("_arquivo_origem", "_carregado_em")


def register_records(landing_rows: DataFrame, folder: str) -> DataFrame:
    """Records of the register files under `folder`, decoded from Latin-1."""
    return lz.decoded(lz.files_under(landing_rows, folder), LATIN1)


def header_names(records: DataFrame, headers: DataFrame | None = None) -> list[str]:
    """Union of the files' lower-cased header names in order of first
    appearance; one short list per file reaches the driver. `headers` spares
    looking for them among the records again."""
    names: list[str] = []
    for row in (headers or lz.headers(records, REGISTER_SEP)).select("header").distinct().collect():
        for n in row["header"]:
            if n not in names:
                names.append(n)
    return names


def register_columns(table_columns: list[str], header: list[str]) -> list[tuple[str, str]]:
    """Target columns: the table's source columns, then header columns the
    table lacks; the three codes are BIGINT, the rest text."""
    cols = [c for c in table_columns if c not in LINEAGE]
    cols += [c for c in header if c not in cols]
    return [(c, "bigint" if c in BIGINT_COLUMNS else "string") for c in cols]


def parse_register(
    records: DataFrame, columns: list[tuple[str, str]], load_time: dt.datetime, headers: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected): one row per non-blank data record that has no more
    fields than its header, typed and with lineage; over-long records are
    set aside with file, linha and reason. `headers` as in `header_names`."""
    data = lz.with_headers(lz.data_records(records, REGISTER_SEP), headers or lz.headers(records, REGISTER_SEP))
    rejected = data.filter(lz.too_long(data)).select(
        "arquivo", "linha", F.lit("too_many_fields").alias("motivo"), F.col("text").alias("conteudo")
    )
    ok = data.filter(~lz.too_long(data))
    rows = lz.typed_rows(ok, columns, LANDING_NULL_TOKENS)
    rows = rows.withColumn("_arquivo_origem", lz.short_path()).withColumn(
        "_carregado_em", F.lit(load_time).cast(T.TimestampNTZType())
    )
    return rows.drop("arquivo", "linha"), rejected


def pending_files(records: DataFrame, log: DataFrame) -> DataFrame:
    """Records of files that have no successful load in the log. The list
    of loaded files (one row per file) is broadcast once its size is proven,
    so the records are filtered where they lie."""
    from quadro.sources.tables import bounded_side

    done = log.filter(F.col("status") == "SUCESSO").select(F.col("arquivo").alias("_done")).distinct()
    return records.join(bounded_side(done), lz.short_path() == F.col("_done"), "left_anti")


def ingest_active_register(spark: SparkSession, base_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Rows that loading the pending landing active-register files appends
    to cadastro_bronze: decoded from Latin-1, ';'-separated, header names
    lower-cased, null tokens nulled, short records padded, over-long ones
    left out, lineage added. Files already loaded successfully are skipped."""
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    records = pending_files(register_records(landing(spark, base_dir), ACTIVE_FOLDER), load_log(spark, base_dir))
    cols = register_columns(bronze(spark, base_dir).columns, header_names(records))
    rows, _ = parse_register(records, cols, load_time)
    return rows


def ingest_retiree_register(spark: SparkSession, base_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """The landing retiree snapshot parsed as aposentados_bronze rows (the
    table is replaced by them)."""
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    records = register_records(landing(spark, base_dir), RETIREE_FOLDER)
    cols = register_columns(retirees(spark, base_dir).columns, header_names(records))
    rows, _ = parse_register(records, cols, load_time)
    return rows


LOG_COLUMNS = (
    "id_carga BIGINT, arquivo STRING, tabela_destino STRING, modo STRING, linhas_lidas BIGINT, "
    "iniciado_em TIMESTAMP_NTZ, concluido_em TIMESTAMP_NTZ, status STRING, mensagem STRING"
)


def stored_log(spark: SparkSession, database: str) -> DataFrame:
    """The database's load log; empty before the first load."""
    if store.table_exists(spark, database, LOAD_LOG):
        return spark.table(f"`{database}`.`{LOAD_LOG}`")
    return spark.createDataFrame([], LOG_COLUMNS)


def files_read(records: DataFrame) -> DataFrame:
    """(_arquivo_origem, lidas): the data records of each file, header-only
    files with 0. Blank records don't count."""
    is_data = (F.col("linha") > 0) & (F.col("text") != "")
    return records.groupBy(lz.short_path().alias("_arquivo_origem")).agg(F.count_if(is_data).alias("lidas"))


def incomplete_files(parsed: DataFrame, rejected: DataFrame, stored: DataFrame, stored_rejects: DataFrame) -> list[str]:
    """Files (a few names at most) whose stored rows or rejects differ from those parsed."""
    columns = [c for c in parsed.columns if c not in LINEAGE]
    missing = []
    for was, now, names in ((parsed, stored, columns), (rejected, stored_rejects, ["arquivo", "linha", "motivo", "conteudo"])):
        if "_arquivo_origem" not in was.columns:
            was, now = (df.withColumn("_arquivo_origem", lz.short_path()) for df in (was, now))
        a, b = loads.load_fingerprints(was, names), loads.load_fingerprints(now, names)
        sides = a.withColumn("side", F.lit(1)).unionByName(b.withColumn("side", F.lit(-1)))
        differ = sides.groupBy(*a.columns).agg(F.sum("side").alias("side")).where("side <> 0")
        missing.append(differ.select("_arquivo_origem"))
    return [r[0] for r in missing[0].union(missing[1]).distinct().limit(5).collect()]


def _new_log_rows(files: DataFrame, log: DataFrame, table: str, mode: str, load_time: dt.datetime, status: str | None) -> DataFrame:
    """One log row per file, numbered on from the log's greatest id."""
    last = log.agg(F.max("id_carga")).scalar()
    number = F.row_number().over(Window.orderBy("_arquivo_origem"))  # one row per received file
    started = F.lit(load_time).cast("timestamp_ntz")
    return files.select(
        (F.coalesce(last, F.lit(0)) + number).alias("id_carga"), F.col("_arquivo_origem").alias("arquivo"),
        F.lit(table).alias("tabela_destino"), F.lit(mode).alias("modo"), F.col("lidas").alias("linhas_lidas"),
        started.alias("iniciado_em"), (F.localtimestamp() if status else F.lit(None)).cast("timestamp_ntz").alias("concluido_em"),
        F.lit(status).cast("string").alias("status"), F.lit(None).cast("string").alias("mensagem"),
    )


def _attempt_time(log: DataFrame, files: DataFrame, table: str) -> dt.datetime | None:
    """The start of the attempt that stopped before it had loaded `files`, if
    any. Times that a finished load shares are not taken up again."""
    own = log.where(F.col("tabela_destino") == table)
    opened = own.where("status is null and modo = 'append'").join(files, F.col("arquivo") == F.col("_arquivo_origem"), "left_semi")
    finished = own.where("status is not null").select("iniciado_em")
    return opened.join(finished, "iniciado_em", "left_anti").agg(F.max("iniciado_em")).first()[0]


def run_ingest_active(spark: SparkSession, landing_rows: DataFrame, database: str, table: str = "cadastro_bronze") -> DataFrame:
    """Load every pending active-register file of the landing zone and return
    the log rows of this run.

    A run is one load time and one partition of the table. Its files are logged
    without a status first; then over-long records go to `<table>_rejeitados`
    and rows to the table; and once what is stored equals what was parsed, by
    count and checksum per file, the files are logged as SUCESSO. A run that
    follows a stop takes up the open load time and writes the same partitions
    again, so whatever the stopped one left is replaced."""
    records = register_records(landing_rows, ACTIVE_FOLDER)
    log = stored_log(spark, database)
    pending = pending_files(records, log)
    files = computed_once(files_read(pending))
    if files.isEmpty():
        return log.limit(0)
    load_time = _attempt_time(log, files, table)
    if not load_time:
        load_time = dt.datetime.now()
        store.append_by_name(_new_log_rows(files, log, table, "append", load_time, None), database, LOAD_LOG)
    else:
        added = files.join(log.where(F.col("iniciado_em") == F.lit(load_time).cast("timestamp_ntz")), F.col("arquivo") == F.col("_arquivo_origem"), "left_anti")
        store.append_by_name(_new_log_rows(added, log, table, "append", load_time, None), database, LOAD_LOG)

    table_columns = spark.table(f"`{database}`.`{table}`").columns if store.table_exists(spark, database, table) else []
    headers = computed_once(lz.headers(pending, REGISTER_SEP))
    rows, rejected = parse_register(pending, register_columns(table_columns, header_names(pending, headers)), load_time, headers)
    rejects = f"{table}_rejeitados"
    store.write_load(rejected, database, rejects, "_carregado_em", load_time)
    store.write_load(rows, database, table, "_carregado_em", load_time)

    this_load = F.col("_carregado_em") == F.lit(load_time).cast("timestamp_ntz")
    stored = [spark.table(f"`{database}`.`{t}`").where(this_load) for t in (table, rejects)]
    if wrong := incomplete_files(rows, rejected, *stored):
        raise RuntimeError(f"stored rows differ from the files; run the load again: {', '.join(wrong)}")

    log = spark.table(f"`{database}`.`{LOAD_LOG}`")
    own = (F.col("iniciado_em") == F.lit(load_time).cast("timestamp_ntz")) & (F.col("tabela_destino") == table)
    done = log.withColumns({"concluido_em": F.when(own, F.localtimestamp()).otherwise(F.col("concluido_em")), "status": F.when(own, "SUCESSO").otherwise(F.col("status"))})
    store.replace_table(done, database, LOAD_LOG)
    return spark.table(f"`{database}`.`{LOAD_LOG}`").where(own)


def newest_snapshot(landing_rows: DataFrame) -> DataFrame:
    """Records of the retiree files of the latest month received."""
    records = register_records(landing_rows, RETIREE_FOLDER)
    month = F.regexp_extract("arquivo", r"(\d{6})[^/]*$", 1)
    return records.where(month == F.lit(records.agg(F.max(month)).first()[0]))


def run_ingest_retirees(spark: SparkSession, landing_rows: DataFrame, database: str, table: str = "aposentados_bronze") -> DataFrame:
    """Replace the retiree table with the newest snapshot, unless all its files
    are loaded already, and return the new log rows (modo 'replace').

    Over-long records go to `<table>_rejeitados`. Readers see the new snapshot
    only once it equals the parsed files, by count and checksum."""
    records, log = newest_snapshot(landing_rows), stored_log(spark, database)
    if pending_files(records, log).isEmpty():
        return log.limit(0)
    load_time = dt.datetime.now()
    table_columns = spark.table(f"`{database}`.`{table}`").columns if store.table_exists(spark, database, table) else []
    headers = computed_once(lz.headers(records, REGISTER_SEP))
    rows, rejected = parse_register(records, register_columns(table_columns, header_names(records, headers)), load_time, headers)
    rejects = f"{table}_rejeitados"
    store.replace_table(rejected, database, rejects)

    def whole(stored: DataFrame) -> None:
        if wrong := incomplete_files(rows, rejected, stored, spark.table(f"`{database}`.`{rejects}`")):
            raise RuntimeError(f"stored rows differ from the files; run the load again: {', '.join(wrong)}")

    store.replace_table(rows, database, table, check=whole)
    store.append_by_name(_new_log_rows(files_read(records), log, table, "replace", load_time, "SUCESSO"), database, LOAD_LOG)
    return spark.table(f"`{database}`.`{LOAD_LOG}`").where(F.col("iniciado_em") == F.lit(load_time).cast("timestamp_ntz"))


def snapshot_diff(old: DataFrame, new: DataFrame, key: list[str], fields: list[str]) -> DataFrame:
    """(key..., change) for every key whose rows differ between two
    snapshots: 'added' (only new), 'removed' (only old) or 'changed' (the
    sets of distinct field tuples differ). Repeated identical rows change
    nothing. Both sides meet in one aggregate on (tuple) and one on (key),
    so null key parts compare as values and no key is joined row by row."""
    tuples = (
        old.select(*fields).distinct().withColumn("_side", F.lit(1))
        .unionByName(new.select(*fields).distinct().withColumn("_side", F.lit(2)))
        .groupBy(*fields)
        .agg(F.bit_or("_side").alias("_sides"))
    )
    per_key = tuples.groupBy(*key).agg(F.bit_or("_sides").alias("_any"), F.min("_sides").alias("_min"))
    change = (
        F.when(F.col("_any") == 2, F.lit("added"))
        .when(F.col("_any") == 1, F.lit("removed"))
        .when(F.col("_min") < 3, F.lit("changed"))
    )
    return per_key.select(*key, change.alias("change")).filter(F.col("change").isNotNull())


def retiree_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retired bonds added, removed or changed between the loaded snapshot
    and the newly received landing file, bonds being (id, matricula)."""
    old = retirees(spark, base_dir)
    fields = [c for c in old.columns if c not in LINEAGE]
    new = ingest_retiree_register(spark, base_dir)
    return snapshot_diff(old, new, ["id_servidor_portal", "matricula"], fields)


def malformed_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing file: header field count, data records and how many are
    blank, short or over-long. Records are counted by their number of fields
    where they lie, so no text is shuffled; the few counts of each file then
    meet its header."""
    recs = lz.decoded(landing(spark, base_dir), LATIN1)
    comma = F.col("arquivo").startswith("entrada/hospital/")
    fields = F.when(comma, lz.field_count(F.col("text"), ",")).otherwise(lz.field_count(F.col("text"), ";"))
    counts = recs.groupBy("arquivo", (F.col("linha") == 0).alias("is_header"), (F.col("text") == "").alias("is_blank"), fields.alias("fields")).agg(
        F.count(F.lit(1)).alias("n")
    )
    expected = F.max(F.when(F.col("is_header"), F.col("fields"))).over(Window.partitionBy("arquivo"))
    total = lambda condition: F.coalesce(F.sum(F.when(~F.col("is_header") & condition, F.col("n"))), F.lit(0)).cast("bigint")
    return (
        counts.withColumn("fields_expected", expected).where("fields_expected is not null").groupBy("arquivo", "fields_expected").agg(
            total(F.lit(True)).alias("records"),
            total(F.col("is_blank")).alias("blank"),
            total(~F.col("is_blank") & (F.col("fields") < F.col("fields_expected"))).alias("short"),
            total(~F.col("is_blank") & (F.col("fields") > F.col("fields_expected"))).alias("long"),
        )
    )


def header_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns on only one side of each landing register file's header and
    its target bronze table's source columns: 'added' (file only) or
    'missing' (table only)."""
    land = landing(spark, base_dir)
    targets = {ACTIVE_FOLDER: bronze(spark, base_dir).columns, RETIREE_FOLDER: retirees(spark, base_dir).columns}
    parts = []
    for folder, cols in targets.items():
        recs = register_records(land, folder).filter(F.col("linha") == 0)
        file_cols = recs.select("arquivo", F.explode(F.transform(F.split("text", ";", -1), F.lower)).alias("column_name"))
        table_cols = F.array(*[F.lit(c) for c in cols if not c.startswith("_")])
        expected = recs.select("arquivo", F.explode(table_cols).alias("column_name"))
        both = (
            file_cols.distinct().withColumn("_s", F.lit(1))
            .unionByName(expected.withColumn("_s", F.lit(2)))
            .groupBy("arquivo", "column_name")
            .agg(F.bit_or("_s").alias("_s"))
        )
        parts.append(both.filter(F.col("_s") != 3).select(
            "arquivo", "column_name", F.when(F.col("_s") == 1, "added").otherwise("missing").alias("change")
        ))
    return parts[0].unionByName(parts[1])


def schema_discovery_ddl(spark: SparkSession, base_dir: str, sample: int = 100) -> DataFrame:
    """Column types inferred from the first `sample` data records of the
    first landing active-register file that has data: (posicao, coluna,
    tipo, tipo_sql). See create_table_ddl for the CREATE TABLE text."""
    recs = register_records(landing(spark, base_dir), ACTIVE_FOLDER)
    data = recs.filter((F.col("linha") > 0) & (F.col("text") != ""))
    first_file = data.agg(F.min("arquivo")).scalar()
    recs = recs.filter(F.col("arquivo") == first_file)
    hdr = lz.headers(recs, REGISTER_SEP, lower=False)
    rows = lz.data_records(recs, REGISTER_SEP)
    w = Window.partitionBy("arquivo").orderBy("linha")
    rows = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= sample)
    j = rows.join(hdr, "arquivo")
    position = (F.col("pos") + 1).cast("int")
    value = F.when(F.size("fields") >= position, F.element_at("fields", position))
    cells = j.select(F.posexplode("header").alias("pos", "coluna"), "fields").select(
        position.alias("posicao"), "coluna", lz.null_tokens(value, LANDING_NULL_TOKENS).alias("v")
    )
    per = cells.groupBy("posicao", "coluna").agg(
        F.count_if(F.col("v").isNull()).alias("empty"),
        F.count_if(F.col("v").isNotNull()).alias("filled"),
        F.count_if(F.col("v").rlike(INTEGER_PATTERN)).alias("ints"),
        F.count_if(F.col("v").rlike(NUMBER_PATTERN)).alias("nums"),
        F.count_if(F.lower(F.col("v")).isin("true", "false")).alias("bools"),
    )
    tipo = (
        F.when((F.col("empty") == 0) & (F.col("ints") == F.col("filled")), F.lit("bigint"))
        .when(F.col("nums") == F.col("filled"), F.lit("double"))
        .when((F.col("empty") == 0) & (F.col("bools") == F.col("filled")), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return per.select(
        "posicao", "coluna", tipo.alias("tipo"),
        F.when(tipo == "bigint", "BIGINT").otherwise("VARCHAR(255)").alias("tipo_sql"),
    )


def create_table_ddl(types: DataFrame, table: str = "cadastro_bronze") -> DataFrame:
    """One row holding valid CREATE TABLE text: quoted names in column
    order, no trailing comma."""
    col = F.concat(F.lit('"'), F.replace(F.col("coluna"), F.lit('"'), F.lit('""')), F.lit('" '), F.col("tipo_sql"))
    ordered = F.array_sort(F.collect_list(F.struct("posicao", col.alias("d"))))
    return types.agg(
        F.concat(
            F.lit(f'CREATE TABLE "{table}" (\n    '),
            F.array_join(F.transform(ordered, lambda s: s["d"]), ",\n    "),
            F.lit("\n)"),
        ).alias("ddl")
    )


HOSPITAL_FOLDER = "hospital/"
UTF8 = "UTF-8"


def _generic_cells(landing_rows: DataFrame) -> DataFrame:
    """(arquivo, linha, coluna, key, v): every cell of the hospital files
    with its header name as written and its case-folded key, null tokens
    nulled."""
    from quadro.functions.register import GENERIC_NULL_TOKENS

    recs = lz.decoded(lz.files_under(landing_rows, HOSPITAL_FOLDER), UTF8)
    hdr = lz.headers(recs, ",", lower=False)
    data = lz.with_headers(lz.data_records(recs, ","), hdr)
    cells = data.select("arquivo", "linha", "fields", F.posexplode("header").alias("pos", "coluna"))
    position = (F.col("pos") + 1).cast("int")
    value = F.when(F.size("fields") >= position, F.element_at("fields", position))
    return cells.select(
        "arquivo", "linha", "coluna", F.lower("coluna").alias("key"),
        lz.null_tokens(value, GENERIC_NULL_TOKENS).alias("v"),
    )


def _fits(v):
    """Per-value type tests used for inference and for appends."""
    return {
        "bigint": v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull(),
        "double": v.rlike(NUMBER_PATTERN),
        "boolean": F.lower(v).isin("true", "false"),
    }


def generic_csv_profile(landing_rows: DataFrame) -> DataFrame:
    """Per (file, column): rows, non-null values and how many fit each
    type. One aggregate over all cells; the result is schema-sized."""
    cells = _generic_cells(landing_rows)
    fits = _fits(F.col("v"))
    return cells.groupBy("arquivo", "coluna", "key").agg(
        F.count_if(F.col("v").isNotNull()).alias("filled"),
        *[F.count_if(cond).alias(t) for t, cond in fits.items()],
    )


def infer_type(filled: int, ints: int, nums: int, bools: int) -> str:
    """The narrowest type all non-empty values of a column support; a column
    without any is a double, which later values fit best."""
    if not filled:
        return "double"
    if ints == filled:
        return "bigint"
    if nums == filled:
        return "double"
    if bools == filled:
        return "boolean"
    return "string"


def plan_generic_loads(
    landing_rows: DataFrame, stored: list[tuple[str, str]] | None = None
) -> tuple[list[tuple[str, str]], list[dict]]:
    """Decide, from the profile alone, the table schema (that of the `stored`
    table, or else of the first file by arrival) and each file's status.
    Returns ([(name, type)], [status])."""
    lz_files = (
        lz.files_under(landing_rows, HOSPITAL_FOLDER)
        .groupBy("arquivo").agg(F.min("recebido_em").alias("t"))
        .orderBy("t", "arquivo").collect()
    )
    order = [r["arquivo"] for r in lz_files]
    prof: dict[str, list] = {}
    for r in generic_csv_profile(landing_rows).collect():
        prof.setdefault(r["arquivo"], []).append(r)
    headers = {
        r["arquivo"]: r["header"]
        for r in lz.headers(lz.decoded(lz.files_under(landing_rows, HOSPITAL_FOLDER), UTF8), ",", lower=False).collect()
    }
    schema = list(stored or [])
    statuses = []
    for i, f in enumerate(order):
        rows = {r["key"]: r for r in prof.get(f, [])}
        header = headers.get(f, [])
        if i == 0 and not stored:
            for name in header:
                r = rows.get(name.lower())
                t = infer_type(r["filled"], r["bigint"], r["double"], r["boolean"]) if r else "double"
                schema.append((name, t))
            statuses.append({"arquivo": f, "error": None})
            continue
        types = {n.lower(): t for n, t in schema}
        error = None
        extra = [n for n in header if n.lower() not in types]
        if extra:
            error = f"columns not in table: {', '.join(extra)}"
        else:
            for name in header:
                r = rows.get(name.lower())
                t = types[name.lower()]
                if r is not None and t != "string" and r[t] != r["filled"]:
                    error = f"values of column {name} do not fit type {t}"
                    break
        statuses.append({"arquivo": f, "error": error})
    return schema, statuses


def _generic_rows(landing_rows: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Typed rows of every hospital file, columns matched by name without
    case, in the table's column order."""
    from quadro.functions.register import GENERIC_NULL_TOKENS

    recs = lz.decoded(lz.files_under(landing_rows, HOSPITAL_FOLDER), UTF8)
    hdr = lz.headers(recs, ",", lower=True)
    data = lz.with_headers(lz.data_records(recs, ","), hdr)
    cols = []
    for name, typ in schema:
        v = lz.null_tokens(lz.field_by_name(name.lower()), GENERIC_NULL_TOKENS)
        if typ == "boolean":
            v = F.lower(v) == "true"
        elif typ != "string":
            v = v.try_cast(typ)
        cols.append(v.alias(name))
    return data.select("arquivo", *cols)


def load_generic_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """One status row per landing hospital-admissions file: the first file
    (by arrival) defines internacoes with types inferred from all its
    values; a later file loads only if its columns exist in the table
    (names compared without case) and its values fit their types."""
    land = landing(spark, base_dir)
    schema, statuses = plan_generic_loads(land)
    counts = lz.data_records(lz.decoded(lz.files_under(land, HOSPITAL_FOLDER), UTF8), ",").groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("_n")
    )
    st = spark.createDataFrame([(s["arquivo"], s["error"]) for s in statuses], "arquivo STRING, error STRING")
    out = st.join(counts, "arquivo", "left")
    ok = F.col("error").isNull()
    return out.select(
        "arquivo",
        F.when(ok, "ok").otherwise("error").alias("status"),
        F.when(ok, F.coalesce(F.col("_n"), F.lit(0))).otherwise(0).cast("bigint").alias("n_rows"),
        "error",
    )


def run_load_generic_csv(spark: SparkSession, landing_rows: DataFrame, database: str, table: str = "internacoes") -> DataFrame:
    """Append every file that fits the table, which the first file ever
    loaded defines; a failing file leaves the table unchanged."""
    stored = spark.table(f"`{database}`.`{table}`").dtypes if store.table_exists(spark, database, table) else None
    schema, statuses = plan_generic_loads(landing_rows, stored)
    good = [s["arquivo"] for s in statuses if s["error"] is None]
    rows = _generic_rows(landing_rows, schema).filter(F.col("arquivo").isin(*good)).drop("arquivo")
    store.append_by_name(rows, database, table)
    return spark.createDataFrame([(s["arquivo"], s["error"]) for s in statuses], "arquivo STRING, error STRING")


# DuckDB reference SQL. Casting the record bytes to text keeps ASCII bytes
# (separators, quotes) and writes every other byte as an escape such as
# \x0D (quotes as \x22), enough to count fields and find trailing CRs.
MALFORMED_RECORD_REPORT_SQL = r"""
WITH r AS (SELECT arquivo, linha,
                  replace(regexp_replace(CAST(conteudo AS VARCHAR), '\\x0D$', ''), '\x22', '"') AS t,
                  CASE WHEN arquivo LIKE 'entrada/hospital/%' THEN ',' ELSE ';' END AS sep
           FROM arquivos_entrada),
n AS (SELECT *, length(regexp_replace(t, '"[^"]*"', '', 'g'))
                - length(replace(regexp_replace(t, '"[^"]*"', '', 'g'), sep, '')) + 1 AS nf
      FROM r),
h AS (SELECT arquivo, nf AS fields_expected FROM n WHERE linha = 0)
SELECT h.arquivo, CAST(h.fields_expected AS INTEGER) AS fields_expected,
       CAST(count(d.linha) AS BIGINT) AS records,
       CAST(coalesce(count_if(d.t = ''), 0) AS BIGINT) AS blank,
       CAST(coalesce(count_if(d.t <> '' AND d.nf < h.fields_expected), 0) AS BIGINT) AS short,
       CAST(coalesce(count_if(d.t <> '' AND d.nf > h.fields_expected), 0) AS BIGINT) AS long
FROM h LEFT JOIN n d ON d.arquivo = h.arquivo AND d.linha > 0
GROUP BY h.arquivo, h.fields_expected
"""

HEADER_DRIFT_REPORT_SQL = r"""
WITH h AS (SELECT arquivo, lower(regexp_replace(CAST(conteudo AS VARCHAR), '\\x0D$', '')) AS t
           FROM arquivos_entrada
           WHERE linha = 0 AND (arquivo LIKE 'entrada/siape/%' OR arquivo LIKE 'entrada/aposentados/%')),
f AS (SELECT DISTINCT arquivo, unnest(string_split(t, ';')) AS column_name FROM h),
tc AS (SELECT CASE table_name WHEN 'cadastro_bronze' THEN 'entrada/siape/' ELSE 'entrada/aposentados/' END AS folder,
              column_name
       FROM duckdb_columns()
       WHERE table_name IN ('cadastro_bronze', 'aposentados_bronze') AND NOT starts_with(column_name, '_')),
e AS (SELECT h.arquivo, tc.column_name FROM h JOIN tc ON starts_with(h.arquivo, tc.folder))
SELECT arquivo, column_name, 'added' AS change FROM (SELECT * FROM f EXCEPT SELECT * FROM e)
UNION ALL
SELECT arquivo, column_name, 'missing' FROM (SELECT * FROM e EXCEPT SELECT * FROM f)
"""
