"""Entry point for ``python -m riskframe.llm`` and ``spark-submit``."""

from riskframe.llm.cli import main

if __name__ == "__main__":
    main()
