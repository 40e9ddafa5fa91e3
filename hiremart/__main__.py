"""Entry point for ``python -m hiremart`` and for ``spark-submit``."""

from hiremart.cli import main

if __name__ == "__main__":
    main()
