"""Run a predefined corpus job and write its result. DATA is a directory of input tables; OUTPUT must not exist yet."""

import argparse

from tickertone.llm import queries
from tickertone.session import build_session

JOBS = {
    "neighbours": queries.nearest_embeddings,
    "mix": queries.source_mix,
    "blocks": queries.mixed_blocks,
    "secrets": queries.secret_scan,
    "quality": queries.quality_scores,
    "near-duplicates": queries.simhash_components,
    "licenses": queries.license_scan,
    "contamination": queries.benchmark_overlap,
    "shards": queries.stratified_shards,
    "lines": queries.deduplicated_lines,
    "collocations": queries.top_collocations,
    "repair-chats": queries.repaired_conversations,
    "format-chats": queries.chat_windows,
    "prepare-chats": queries.repaired_chat_windows,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tickertone.llm", description=__doc__
    )
    parser.add_argument("job", choices=list(JOBS))
    parser.add_argument("data", metavar="DATA")
    parser.add_argument("output", metavar="OUTPUT")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
