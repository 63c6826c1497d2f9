import re
from pathlib import Path

import pyarrow.parquet as pq

from logfold.sources.logs import open_log
from tests.support import append_parquet_file


def test_readme_examples_run(spark, datasets, tmp_path):
    records = pq.read_table(datasets / "sf0.001" / "bank_transactions.parquet")
    append_parquet_file(tmp_path / "in/transactions", records)
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    examples = "".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    exec(re.sub(r'"(in|out|state)/', rf'"{tmp_path}/\1/', examples), {})

    non_null_key_count = len(records) - records["record_key"].null_count
    assert open_log(spark, tmp_path / "out/seen").read().count() == non_null_key_count
