"""Entry point for ``python -m tastemill.llm`` and ``spark-submit``."""

from tastemill.llm.cli import main

if __name__ == "__main__":
    main()
