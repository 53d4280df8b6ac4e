import runpy

import pytest


def test_help_lists_corpus_jobs(monkeypatch, capsys):
    monkeypatch.setattr("sys.argv", ["shoplens.llm", "--help"])
    with pytest.raises(SystemExit):
        runpy.run_module("shoplens.llm", run_name="__main__")
    assert {"jaccard_components", "secret_spans"} <= set(
        capsys.readouterr().out.split()
    )
