"""Run one corpus job: ``python -m wardscore.llm near_duplicates DATA_DIR --result OUT``."""

from wardscore.__main__ import main
from wardscore.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
