"""Run a corpus job from the command line: ``python -m fieldlens.llm --help``."""

from fieldlens.cli import main
from fieldlens.llm import jobs

JOBS = (
    jobs.archive_pages,
    jobs.assess_quality,
    jobs.audit_filter_orders,
    jobs.score_toxicity,
    jobs.score_against_good_documents,
    jobs.resample_towards_benchmark,
    jobs.remove_repeated_lines,
    jobs.remove_repeated_passages,
    jobs.group_near_duplicates,
    jobs.find_benchmark_leaks,
    jobs.pseudonymize_documents,
    jobs.count_document_tokens,
    jobs.encode_documents,
)

if __name__ == "__main__":
    main(jobs=JOBS)
