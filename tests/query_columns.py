"""Output schemas that callers rely on for queries without SQL. Each entry lists query names, then their columns."""

from __future__ import annotations

_COLUMN_SPECS = """
analyze_repositories:
    request_id bigint, commit_hash string, repo string, branch string, commit_date string, execution_started_at string,
    total_classes int, total_methods int, avg_wmc double, avg_lcom double, max_cc int, total_loc bigint,
    total_files int, python_files int, non_python_files int, execution_id string

publish_run_bundles:
    request_id bigint, output_name string, folder string, items bigint, database_name string

cloud_refresh_run:
    bucket string, table_name string, request_id bigint, row_count bigint, partitions bigint

measure_draft_commits:
    repo string, commit_hash string, file_path string, language string, status string, loc int, complexity_signal int,
    classes bigint, methods bigint, total_cc bigint, total_fanout bigint

package_stability:
    repo string, commit_hash string, package string, classes bigint, internal_edges bigint, afferent bigint,
    efferent bigint, instability double

branch_divergence:
    repo string, branch string, base_commit string, ahead bigint, behind bigint, files_changed bigint,
    files_conflicting bigint, loc_change bigint, cc_change bigint

source_method_metrics:
    repo string, commit_hash string, class_name string, method_name string, language string, cc int, loc int, lloc int,
    parameters int, fanin int, fanout int

source_class_metrics:
    repo string, commit_hash string, class_name string, language string, wmc int, fanin int, fanout int, cbo int,
    rfc int, lcom double

snapshot_summary:
    repo string, commit_hash string, total_classes int, total_methods int, avg_wmc double, avg_lcom double, max_cc int,
    total_loc bigint, total_files int, python_files int, non_python_files int

class_centrality_rank:
    repo string, commit_hash string, class_name string, in_degree bigint, out_degree bigint, score double

python_modules:
    repo string, commit_hash string, file_path string, module string, status string

python_method_facts fallback_brace_methods java_method_facts javascript_method_facts typescript_method_facts
go_method_facts rust_method_facts csharp_method_facts:
    repo string, commit_hash string, class_name string, method_name string, cc int, loc int, lloc int, parameters int,
    fanout int, instance_vars array<string>

python_class_index:
    repo string, commit_hash string, class_name string, file_path string, simple_name string, definitions int,
    methods array<string>, base_count int, is_unique boolean

python_import_bindings:
    repo string, commit_hash string, file_path string, alias string, kind string, target string

python_base_classes:
    repo string, commit_hash string, class_name string, base_class string

python_annotation_types:
    repo string, commit_hash string, kind string, owner string, parameter_name string, annotated_class string

python_inherited_methods:
    repo string, commit_hash string, class_name string, method_simple_name string, owner_class string, depth int

python_variable_types:
    repo string, commit_hash string, method_name string, variable string, bound_class string

python_call_edges:
    repo string, commit_hash string, caller_class string, caller_method string, target_class string,
    target_method string

python_class_metrics:
    repo string, commit_hash string, class_name string, wmc int, fanin int, fanout int, cbo int, rfc int, lcom double

brace_syntax_validation draft_syntax_validation:
    repo string, commit_hash string, file_path string, language string, problem string, problem_line int

java_call_targets js_ts_call_targets go_call_targets rust_call_targets csharp_call_targets:
    repo string, commit_hash string, class_name string, method_name string, direct_calls array<string>,
    class_refs array<string>

brace_call_edges:
    repo string, commit_hash string, caller_class string, caller_method string, call_text string, rule string,
    target_class string, target_method string

distinct_code_estimates:
    language string, commit_month string, row_count bigint, classes bigint, methods bigint

predict_analysis_duration:
    line_id bigint, execution_id string, commit_hash string, actual_seconds double, predicted_seconds double

predict_change_prone_files:
    repo string, file_path string, past_changes bigint, changed_later boolean, probability double

cluster_class_profiles:
    repo string, class_name string, wmc int, fanin int, cbo int, rfc int, lcom double, profile int, distance double
"""

COLUMNS = {
    name: [tuple(column.split()) for column in columns.split(",")]
    for names, columns in (entry.split(":") for entry in _COLUMN_SPECS.split("\n\n"))
    for name in names.split()
}
