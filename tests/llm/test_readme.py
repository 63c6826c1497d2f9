import re
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from logfold import llm


def test_readme_example_writes_full_sequences(spark, datasets, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(
        example.replace('"in/', f'"{datasets}/sf0.001/').replace(
            '"out/', f'"{tmp_path}/'
        ),
        {},
    )

    byte_lengths = pc.binary_length(
        pq.read_table(tmp_path / "sequences")["token_ids"]
    ).to_pylist()
    assert byte_lengths.count(4 * 2048) >= len(byte_lengths) - 1 > 20
