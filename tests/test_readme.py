"""Check that the README examples run and behave as documented, using synthetic employee data."""

import re
from pathlib import Path

from tests.support import to_multiset, write_files


def test_readme_python_examples(spark, tmp_path):
    files = {
        "a.csv": "id,name,dept\n1,Ann,Sales\n2,Bo,Sales\n",
        "b.csv": "id,name,dept\nx,Cy,\n",
    }
    write_files(tmp_path / "landing", files)
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    namespace = {}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example.replace("/data/", f"{tmp_path}/"), namespace)
    assert to_multiset(namespace["staff"].read()) == to_multiset(
        [(1, "Ann", "Sales"), (2, "Bo", "Sales")]
    )
    assert to_multiset(
        namespace["moves"].archive.read().select("id", "dept", "action")
    ) == to_multiset([(2, "Sales", "DELETE"), (2, "Legal", "INSERT")])
