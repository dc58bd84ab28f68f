"""Tests that the documentation stays in sync with the CLI commands and configuration limits."""

import re
from pathlib import Path

import pytest

from weirhouse import settings
from weirhouse.cli import main

REPO_ROOT = Path(__file__).resolve().parents[1]


def read_documented_names(doc_path: str) -> set[str]:
    return set(
        re.findall(
            r"^\| `([^`]+)` \|",
            (REPO_ROOT / doc_path).read_text(encoding="utf-8"),
            re.MULTILINE,
        )
    )


def test_all_cli_commands_are_documented(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    commands = set(re.findall(r"^    ([a-z-]+)", capsys.readouterr().out, re.MULTILINE))
    assert commands and commands <= read_documented_names("README.md")


def test_all_config_limits_are_documented():
    limit_keys = {
        value.key
        for value in vars(settings).values()
        if isinstance(value, settings.ConfigLimit)
    }
    assert limit_keys == {
        name
        for name in read_documented_names("docs/operations.md")
        if name.startswith("spark.weirhouse.")
    }
