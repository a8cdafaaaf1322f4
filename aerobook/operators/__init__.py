"""Table operators: id assignment, joins with checked broadcasts, integrity,
bulk booking changes, scheduling rules and graph closures."""
