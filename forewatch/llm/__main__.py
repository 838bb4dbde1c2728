"""Run a corpus job from the command line: `python -m forewatch.llm JOB DATA_DIR`."""

from forewatch.cli import main
from forewatch.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
