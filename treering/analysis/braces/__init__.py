"""Analysis of the brace languages: Java, JavaScript, TypeScript, Go, Rust and C#."""
