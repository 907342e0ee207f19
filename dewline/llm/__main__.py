"""Entry point for ``python -m dewline.llm`` and ``spark-submit``."""

from dewline.llm.cli import main

main()
