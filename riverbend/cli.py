"""Run a job by name from the command line.

    python -m riverbend.cli list
    python -m riverbend.cli run stock_yearly_summary /data/tables --show 20
    spark-submit riverbend/cli.py run word_count /data/tables --output /data/out/word_count

Each job reads the input tables ``{tables_dir}/{name}.parquet`` it needs and
returns a DataFrame, which is shown or written as Parquet.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riverbend.plans import (audit, keyed_cells, salaries, salary_tables, stocks, students, timestamps,
                             visit_table, visits, words)
from riverbend.session import build_session
from riverbend.streaming import audit_stream, audit_table, gender_index, sentences

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "stock_yearly_summary": stocks.stock_yearly_summary,
    "stock_overall_summary": stocks.stock_overall_summary,
    "stock_dividend_yield": stocks.stock_dividend_yield,
    "stock_moving_averages": stocks.stock_moving_averages,
    "file_term_weights": words.file_term_weights_query,
    "salary_row_history": salaries.salary_row_history,
    "audit_commands_per_user_daily": audit.audit_commands_per_user_daily,
    "audit_path_usage": audit.audit_path_usage,
    "audit_client_sessions": audit.audit_client_sessions,
    "audit_log_table": audit_table.audit_log_table,
    "price_dividend_join": stocks.price_dividend_join_query,
    "coerce_prices_to_double": stocks.coerce_prices_query,
    "price_years": stocks.price_years_query,
    "price_dates_checked": stocks.price_dates_checked_query,
    "top_visitors": visits.top_visitors_query,
    "potus_visit_records": visits.potus_visit_records,
    "visits_by_host": visits.visits_by_host_query,
    "visits_by_month": visits.visits_by_month_query,
    "returning_visitors": visit_table.returning_visitors,
    "approx_top_visitors": visits.approx_top_visitors_query,
    "word_count": words.word_count,
    "top_words": words.top_words_query,
    "split_tokens_drop_trailing": words.split_tokens_drop_trailing,
    "split_tokens_keep_empty": words.split_tokens_keep_empty,
    "split_tokens_whitespace": words.split_tokens_whitespace,
    "distinct_tokens_per_file_approx": words.distinct_tokens_per_file,
    "stemmed_word_count": words.stemmed_word_count,
    "stemmed_word_count_headerless": words.stemmed_word_count_headerless,
    "english_terms": words.english_terms_query,
    "avg_salary_by_gender_zip": salaries.avg_salary_by_gender_zip_query,
    "deviation_from_zip_mean_age": salaries.deviation_from_zip_mean_age_query,
    "salary_quartiles_by_zip": salaries.salary_quartiles_by_zip_query,
    "gender_breakdown_from_table": salaries.gender_breakdown_from_table,
    "gender_breakdown_from_file": salaries.gender_breakdown_from_file,
    "salary_lines_strict": salaries.salary_lines_strict,
    "salary_lines_validated": salaries.salary_lines_validated,
    "insert_select": salaries.insert_select_query,
    "insert_values": salaries.insert_values_query,
    "update_where": salaries.update_where_query,
    "delete_where": salaries.delete_where_query,
    "upsert_by_key": salaries.upsert_by_key,
    "keyed_salary_upserts": salaries.keyed_salary_upserts,
    "compact_changes_minor": salaries.compact_changes_minor,
    "compact_changes_major": salaries.compact_changes_major,
    "covering_index_by_gender": salaries.covering_index_query,
    "gender_index_upkeep": gender_index.gender_index_upkeep,
    "visit_records_table": visit_table.visit_records_table,
    "word_requests_answered_live": sentences.word_requests_answered_live,
    "rolling_top_words": sentences.rolling_top_words,
    "assign_sequence_ids": salaries.assign_sequence_ids,
    "load_salary_file_to_database": salaries.load_salary_file_to_database_rows,
    "table_file_report": salary_tables.table_file_report,
    "import_salaries_to_orc": salary_tables.import_salaries_to_orc,
    "kmeans_1d": students.kmeans_1d,
    "kmeans_1d_assignments": students.kmeans_1d_assignments,
    "nearest_centroid": students.nearest_centroid,
    "shift_timestamp_text": timestamps.shift_timestamp_text_query,
    "permanent_time_shift_function": timestamps.permanent_time_shift_function,
    "import_salaries_to_cells": keyed_cells.import_salaries_to_cells,
    "scan_keyed_cells": keyed_cells.scan_keyed_cells,
    "keyed_table_view": keyed_cells.keyed_table_view,
    "key_ordered_scan": keyed_cells.key_ordered_scan,
    "put_cells": keyed_cells.put_cells,
    "keyed_salary_etl": keyed_cells.keyed_salary_etl_query,
    "audit_records": audit.audit_records_query,
    "audit_command_counts_hourly": audit.audit_command_counts_hourly,
    "audit_client_daily_activity": audit.audit_client_daily_activity,
    "audit_top_clients": audit.audit_top_clients,
    "audit_distinct_clients_per_day_approx": audit.audit_distinct_clients_per_day_approx,
    "audit_denied_requests": audit.audit_denied_requests,
    "audit_delivery_lateness": audit.audit_delivery_lateness,
    "audit_command_counts": audit_stream.audit_command_counts,
    "audit_command_running_totals": audit_stream.audit_command_running_totals,
    "audit_messages_deduplicated": audit_stream.audit_messages_deduplicated,
    "stream_split_words": sentences.stream_split_words,
    "streaming_word_count_totals": sentences.streaming_word_count_totals,
    "streaming_word_count_state_query": sentences.streaming_word_count_state_query,
    "word_lookup": sentences.word_lookup,
    "streaming_word_count_running": sentences.streaming_word_count_running,
    "streaming_word_count_multilang": sentences.streaming_word_count_multilang,
    "running_word_counts_backfill": sentences.running_word_counts_backfill,
    "word_counts_by_category": sentences.word_counts_by_category_query,
    "frequent_words_approx": sentences.frequent_words_approx,
    "replay_sentence_batches": sentences.replay_sentence_batches,
    "stream_sentences_to_rolling_files": sentences.stream_sentences_to_rolling_files,
    "publish_sentences_to_topic": sentences.publish_sentences_to_topic,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riverbend")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--output", help="write the result as Parquet here instead of showing it")
    run.add_argument("--replace", action="store_true", help="replace an existing output folder")
    run.add_argument("--master", help="Spark master (default: taken from spark-submit)")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
