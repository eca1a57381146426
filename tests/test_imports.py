"""Every library module imports on its own, without the entry-point glue."""

import importlib
import os
import pkgutil
import subprocess
import sys

import tallybook


def test_modules_import_without_entry_glue():
    names = [m.name for m in pkgutil.walk_packages(tallybook.__path__, "tallybook.")]
    code = (
        "import importlib, sys\n"
        f"for n in {names!r}: importlib.import_module(n)\n"
        "assert '_checks' not in sys.modules and '__spark_entry__' not in sys.modules\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code], check=True, cwd=root)
    assert len(names) > 20
    for n in names:
        importlib.import_module(n)
