"""Entry point for ``python -m buyerscope.plans JOB DATA_DIR OUTPUT_DIR``."""

from buyerscope.plans.launcher import main

if __name__ == "__main__":
    main()
