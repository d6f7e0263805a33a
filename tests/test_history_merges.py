"""Merging loads one at a time gives what the full jobs give over all of them."""

import datetime as dt
import random

import pytest

from quadro.operators import loads
from quadro.plans import history

SCHEMA = (
    "id_servidor_portal BIGINT, matricula STRING, padrao_cargo STRING, cod_uorg_lotacao BIGINT, "
    "situacao_vinculo STRING, _arquivo_origem STRING, _carregado_em TIMESTAMP_NTZ"
)


@pytest.mark.parametrize("seed", [1, 2])
def test_merging_load_by_load_equals_the_full_jobs(spark, seed):
    rng = random.Random(seed)
    loaded = []
    # Month 3 comes late, and one file of month 2 is loaded again with other values.
    for at, (month, part) in enumerate([(1, 1), (1, 2), (2, 1), (4, 1), (5, 1), (3, 1), (2, 1), (3, 2)], 1):
        file = f"siape/20250{month}_Cadastro_01_0{part}.csv"
        loaded.append([(rng.randrange(6), rng.choice(["m", None]), rng.choice(["I", "II", None]), rng.randrange(2), "ATIVO", file, dt.datetime(2025, 6, at)) for _ in range(12)])
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in loaded]
    everything = spark.createDataFrame(sum(loaded, []), SCHEMA)
    for df in [*frames, frames[-1]]:
        current = history.merge_current_bonds(spark, df, f"t_merge_{seed}")
        versions = history.merge_bond_history(spark, df, f"t_merge_{seed}")
    snap = loads.snapshot_rows(everything)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(current) == rows(history.current_state(snap).select(current.columns))
    assert rows(versions) == rows(history.versions(history.month_rows_per_bond(snap)).drop("meses"))
