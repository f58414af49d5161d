"""``python -m holdfast.llm JOB DATA_DIR`` runs one of the corpus jobs."""

import sys

from holdfast.cli import main
from holdfast.llm import jobs

sys.exit(main(modules=[jobs]))
