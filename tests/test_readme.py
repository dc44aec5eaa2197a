import re
from pathlib import Path

from tests.support import to_multiset


def example(index: int) -> str:
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    return re.findall(r"```python\n(.*?)```", readme, re.DOTALL)[index]


def test_revenue_example_prints_report(spark, sample_dir, tmp_path, capsys):
    code = (
        example(1)
        .replace("/data/crm", sample_dir)
        .replace("/data/scratch", str(tmp_path))
    )
    exec(code, {"spark": spark})
    assert "charge_month" in capsys.readouterr().out


def test_quick_start_produces_documented_results():
    namespace = {}
    exec(example(0), namespace)
    assert to_multiset(
        namespace["history"].select("sku", "price", "is_current")
    ) == to_multiset([("tea", 3, False), ("tea", 4, True), ("jam", 5, False)])
    assert to_multiset(namespace["back_then"].select("sku", "price")) == to_multiset(
        [("tea", 3), ("jam", 5)]
    )
