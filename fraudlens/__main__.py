"""``python -m fraudlens JOB FOLDER OUTPUT``: see :mod:`fraudlens.cli`."""

from fraudlens.cli import main

if __name__ == "__main__":
    main()
