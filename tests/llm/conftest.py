"""Python workers of the test session import the library from this checkout."""

import os
from pathlib import Path

_root = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([_root, *filter(None, [os.environ.get("PYTHONPATH")])])
